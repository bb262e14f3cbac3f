"""Silver layer: one row per governorate and observation time, with readable column names."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from skyledger.functions.keys import clean_name
from skyledger.functions.times import next_monotonic_timestamp, timestamp_ntz_literal
from skyledger.operators.upsert import upsert
from skyledger.operators.winners import max_row_per_key
from skyledger.session import run_concurrently
from skyledger.sources.table import Table
from skyledger.warehouse.datasets import Dataset
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


def with_governorate(df: DataFrame, aliases: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the `governorate` that each `city` maps to, and an `aliased` flag.

    The cleaned name is looked up in the dataset's aliases, non-recursively. Unmatched names are kept,
    and an alias that maps to null rejects the location.
    """
    dataset_aliases = aliases.filter(col("dataset") == dataset.name).selectExpr(
        "raw_name", "governorate AS alias"
    )
    return (
        df.withColumn("cleaned", clean_name("city"))
        .join(dataset_aliases, expr("cleaned = raw_name"), "left")
        .selectExpr(
            "* EXCEPT (cleaned, raw_name, alias)",
            "IF(raw_name IS NULL, cleaned, alias) AS governorate",
            "raw_name IS NOT NULL AS aliased",
        )
    )


def with_silver_key(
    bronze: DataFrame, aliases: DataFrame, dataset: Dataset
) -> DataFrame:
    """Add the silver key columns (governorate and time) to all bronze rows. Either may be null."""
    return with_governorate(bronze, aliases, dataset).withColumn(
        dataset.time_column, expr(dataset.time_sql)
    )


def rejection_reason(dataset: Dataset) -> Column:
    """Return the rejection reason: 'place' for a null governorate, else 'time' for a null time, else null."""
    return when(col("governorate").isNull(), "place").when(
        col(dataset.time_column).isNull(), "time"
    )


def get_valid_rows(
    bronze: DataFrame, aliases: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the bronze rows with a complete silver key, including duplicates and superseded rows."""
    keyed_df = with_silver_key(bronze, aliases, dataset)
    return keyed_df.filter(
        f"governorate IS NOT NULL AND {dataset.time_column} IS NOT NULL"
    )


def current_rows(
    bronze: DataFrame,
    aliases: DataFrame,
    dataset: Dataset,
    needed: Collection[str] | None = None,
) -> DataFrame:
    """Deduplicate bronze rows into silver rows, keeping the latest load per key, then the greatest measures.

    Ties are broken in column order, so a measure never affects the values chosen for earlier ones. If
    only some silver measures are `needed`, those after the last needed one are pruned from the scan and shuffle.
    """
    measures = [
        (source, target)
        for source, target in dataset.measures.items()
        if source in bronze.columns
    ]
    while needed is not None and measures and measures[-1][1] not in needed:
        measures.pop()
    renamed_df = get_valid_rows(bronze, aliases, dataset).selectExpr(
        *dataset.key,
        *(f"{source} AS {target}" for source, target in measures),
        "load_timestamp",
    )
    return max_row_per_key(renamed_df, dataset.key, ["load_timestamp"])


def rejected_rows(bronze: DataFrame, aliases: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the bronze rows with an incomplete silver key, unchanged except for an added `reason`."""
    keyed_df = with_silver_key(bronze, aliases, dataset).withColumn(
        "reason", rejection_reason(dataset)
    )
    return keyed_df.filter("reason IS NOT NULL").selectExpr(*bronze.columns, "reason")


def load_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    bronze: DataFrame,
    aliases: DataFrame,
    *,
    full_refresh: bool = False,
) -> None:
    """Upsert bronze loads newer than the silver table's high-water mark, or rebuild the table with `full_refresh`.

    Rows with an incomplete key go to the rejects table. Each table commits its own high-water mark
    along with its rows, so an interrupted run is safe to retry.
    """
    silver = warehouse.silver[dataset]
    rejects = warehouse.rejects[dataset]
    pending_df = (
        bronze
        if full_refresh
        else _filter_loaded_after(bronze, get_high_water_mark(warehouse, dataset))
    )
    latest_load = (
        pending_df.agg(F.max("load_timestamp").cast("string")).first()[0] or ""
    )
    now = next_monotonic_timestamp(silver.marks.get("transformed_at"))
    marks = {"loaded_through": latest_load, "transformed_at": now}

    def update_table(
        table: Table,
        transform: Callable[..., DataFrame],
        write_incremental: Callable[..., None],
    ) -> None:
        high_water_mark = "" if full_refresh else table.marks.get("loaded_through", "")
        df = transform(
            _filter_loaded_after(bronze, high_water_mark), aliases, dataset
        ).withColumn("transform_timestamp", timestamp_ntz_literal(now))
        if full_refresh or not table.exists:
            table.overwrite(df, marks)
        elif latest_load > high_water_mark:
            write_incremental(df, marks=marks)
        else:
            table.declare(df.schema)

    run_concurrently(
        warehouse.spark,
        lambda: update_table(
            silver, current_rows, partial(upsert, silver, keys=dataset.key)
        ),
        lambda: update_table(rejects, rejected_rows, rejects.append),
    )
    log.info(
        "Silver %s holds the loads up to %s.",
        dataset.name,
        silver.marks["loaded_through"],
    )


def get_high_water_mark(warehouse: Warehouse, dataset: Dataset) -> str:
    """Return the ISO timestamp of the latest bronze load committed to both silver and rejects, or "" if none."""
    tables = (warehouse.silver[dataset], warehouse.rejects[dataset])
    return min(table.marks.get("loaded_through", "") for table in tables)


def _filter_loaded_after(df: DataFrame, timestamp: str) -> DataFrame:
    return (
        df.filter(col("load_timestamp") > timestamp_ntz_literal(timestamp))
        if timestamp
        else df
    )
