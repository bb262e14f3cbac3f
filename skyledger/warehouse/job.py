"""Batch job orchestration. Each step tracks progress in its own tables, so rerunning resumes an interrupted job."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.operators.upsert import insert_new
from skyledger.session import run_concurrently, sortable_splits
from skyledger.sources.csv_files import FileSource, Inbox
from skyledger.warehouse.bronze import load_bronze
from skyledger.warehouse.datasets import DATASETS, Dataset
from skyledger.warehouse.dimensions import (
    build_dim_date,
    build_dim_governorate,
    extend_dim_governorate,
)
from skyledger.warehouse.facts import load_fact
from skyledger.warehouse.lake import Lake, build_file_inventory
from skyledger.warehouse.layout import Warehouse, list_partitions_loaded_after
from skyledger.warehouse.quality import check_gold
from skyledger.warehouse.silver import load_silver, get_high_water_mark
from skyledger.warehouse.summaries import run_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lookups:
    """Manually maintained lookup tables.

    `aliases` has `dataset`, `raw_name` and `governorate`; `regions` has `governorate` and `region_name`.
    """

    aliases: DataFrame
    regions: DataFrame


def run_batch(
    warehouse: Warehouse,
    inbox: Inbox,
    lake: Lake,
    lookups: Lookups,
    *,
    full_refresh: bool = False,
    extend_dimension: bool = False,
) -> DataFrame:
    """Load CSV files into a validated star schema, and report row counts, rejects and failed checks per table.

    Files already in the lake are loaded before the inbox is uploaded, so that inbox files
    get a later load timestamp and their revisions take precedence.
    """

    def read_unprocessed(dataset: Dataset) -> DataFrame:
        bronze = warehouse.bronze[dataset]
        return bronze.read(
            list_partitions_loaded_after(
                bronze,
                None if full_refresh else get_high_water_mark(warehouse, dataset),
            )
        )

    load_files(warehouse, lake)
    lake.upload(inbox)
    log.info(
        "CSV files in the lake: %s",
        dict(build_file_inventory(lake.names()).drop("total_files").collect()),
    )
    load_files(warehouse, lake)
    bronze_dfs = {dataset: read_unprocessed(dataset) for dataset in DATASETS}
    transform(
        warehouse,
        bronze_dfs,
        lookups,
        full_refresh=full_refresh,
        extend_dimension=extend_dimension,
    )
    return run_report(warehouse, check_gold(warehouse))


def load_files(warehouse: Warehouse, source: FileSource) -> None:
    """Ingest new files into all three bronze tables."""
    _run_per_dataset(
        warehouse, DATASETS, lambda dataset: load_bronze(warehouse, dataset, source)
    )


def transform(
    warehouse: Warehouse,
    bronze_dfs: Mapping[Dataset, DataFrame],
    lookups: Lookups,
    *,
    full_refresh: bool = False,
    extend_dimension: bool = False,
) -> None:
    """Update the silver, dimension and fact tables, in that order, from the given bronze data.

    Existing dimensions are left unchanged, unless `extend_dimension` appends new governorates or
    `full_refresh` rebuilds every table.
    """

    def update_silver(dataset: Dataset) -> None:
        load_silver(
            warehouse,
            dataset,
            bronze_dfs[dataset],
            lookups.aliases,
            full_refresh=full_refresh,
        )

    def update_governorates() -> None:
        silver_dfs = (
            table.read() for table in warehouse.silver.values() if table.exists
        )
        if extend_dimension and warehouse.dim_governorate.exists and not full_refresh:
            extend_dim_governorate(
                warehouse.dim_governorate, silver_dfs, lookups.regions
            )
        else:
            build_dim_governorate(
                warehouse.dim_governorate,
                silver_dfs,
                lookups.regions,
                full_refresh=full_refresh,
            )

    with sortable_splits(warehouse.spark):
        _run_per_dataset(warehouse, bronze_dfs, update_silver)
        update_dates = partial(
            build_dim_date, warehouse.dim_date, full_refresh=full_refresh
        )
        run_concurrently(warehouse.spark, update_governorates, update_dates)
        _run_per_dataset(
            warehouse,
            bronze_dfs,
            partial(load_fact, warehouse, full_refresh=full_refresh),
        )


def rebuild_dimensions(warehouse: Warehouse, regions: DataFrame) -> None:
    """Rebuild both dimensions, then rekey the facts and backfill them from silver. Bronze and silver are unchanged.

    The current surrogate keys are archived first, so after an interruption any later run can rekey the facts exactly once.
    """
    dimension = warehouse.dim_governorate
    old_keys = dimension.read().withColumn(
        "built_at", lit(dimension.marks.get("built_at", ""))
    )
    insert_new(warehouse.retired_keys, old_keys, ["built_at", "governorate_key"])
    datasets = [dataset for dataset, table in warehouse.silver.items() if table.exists]
    build_dim_governorate(
        dimension,
        (warehouse.silver[dataset].read() for dataset in datasets),
        regions,
        full_refresh=True,
    )
    build_dim_date(warehouse.dim_date, full_refresh=True)
    with sortable_splits(warehouse.spark):
        _run_per_dataset(warehouse, datasets, partial(load_fact, warehouse))


def _run_per_dataset(
    warehouse: Warehouse, datasets: Iterable[Dataset], step: Callable[[Dataset], object]
) -> None:
    run_concurrently(warehouse.spark, *(partial(step, dataset) for dataset in datasets))
