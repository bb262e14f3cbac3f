"""Batch warehouse plans for individual stages and end-to-end runs. Each plan starts with its own empty warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.plans.inputs import FIRST_RUN_CUTOFF, InputTables
from skyledger.session import run_concurrently
from skyledger.sources.workspace import new_work_dir
from skyledger.warehouse import dimensions
from skyledger.warehouse.bronze import load_bronze
from skyledger.warehouse.datasets import AIR, DATASETS, SOLAR, WEATHER, Dataset
from skyledger.warehouse.facts import load_fact
from skyledger.warehouse.job import load_files, rebuild_dimensions, run_batch, transform
from skyledger.warehouse.lake import Lake, build_file_inventory
from skyledger.warehouse.layout import Warehouse, union_datasets
from skyledger.warehouse.quality import check_gold, read_stored_failures
from skyledger.warehouse.silver import load_silver
from skyledger.warehouse.summaries import (
    Snapshot,
    changes_between,
    key_changes_between,
    layer_summary,
)


def batch_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from CSV files to a tested star schema; return row, reject and failed test counts per table."""
    inputs = InputTables(spark, data_dir)
    return run_batch(
        _create_warehouse(spark),
        inputs.files("inbox"),
        _create_lake(inputs),
        inputs.lookups(),
    )


def landing_upload_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload new CSV files from the inbox and return each file's outcome and resulting line count in the lake."""
    inputs = InputTables(spark, data_dir)
    inbox = inputs.files("inbox")
    lake = _create_lake(inputs)
    outcomes = lake.upload(inbox)
    line_counts = lake.line_counts(
        outcomes.filter("outcome != 'ignored'").select("file_name")
    )
    files = inbox.listing.join(outcomes, "file_name").join(
        line_counts, "file_name", "left"
    )
    return files.selectExpr(
        "file_id", "file_name", "outcome", "line_count AS lake_lines"
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's CSV files per dataset after the upload, failing if there are none."""
    inputs = InputTables(spark, data_dir)
    return build_file_inventory(
        inputs.files("lake").with_new(inputs.files("inbox")).names()
    )


def bronze_air_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each air pollution file once, from the lake and then the inbox, and return the bronze table."""
    return _load_bronze_incrementally(InputTables(spark, data_dir), AIR)


def bronze_solar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each solar energy file once, from the lake and then the inbox, and return the bronze table."""
    return _load_bronze_incrementally(InputTables(spark, data_dir), SOLAR)


def bronze_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily weather file once, from the lake and then the inbox, and return the bronze table."""
    return _load_bronze_incrementally(InputTables(spark, data_dir), WEATHER)


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return the load history: valid and rejected line counts and first error per file."""
    history = _load_all_files(InputTables(spark, data_dir)).load_history
    return union_datasets(lambda dataset: history[dataset].read()).drop(
        "load_no", "load_timestamp"
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return the raw quarantined lines with rejection reasons, so they can be repaired."""
    quarantine = _load_all_files(InputTables(spark, data_dir)).quarantine
    return union_datasets(lambda dataset: quarantine[dataset].read()).drop(
        "load_no", "load_timestamp"
    )


def silver_air_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Build the silver air pollution table from loads before `split`, upsert later loads and return the result."""
    return _load_silver_incrementally(InputTables(spark, data_dir), AIR, split)


def silver_solar_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Build the silver solar energy table from loads before `split`, upsert later loads and return the result."""
    return _load_silver_incrementally(InputTables(spark, data_dir), SOLAR, split)


def silver_weather_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Build the silver daily weather table from loads before `split`, upsert later loads and return the result."""
    return _load_silver_incrementally(InputTables(spark, data_dir), WEATHER, split)


def dim_governorate_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the governorate dimension from all three datasets, with a dense surrogate key and region per name."""
    warehouse = _create_warehouse(spark)
    _build_governorate_dimension(warehouse, InputTables(spark, data_dir))
    return warehouse.dim_governorate.read().drop("created_at", "updated_at")


def dim_governorate_extend(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Add governorates first loaded at or after `split`, preserving existing surrogate keys.

    The result also includes the keys that a full rebuild would assign.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    table = warehouse.dim_governorate
    _build_governorate_dimension(warehouse, inputs, split)
    is_new = col("created_at") > timestamp_ntz_literal(table.marks["updated_at"])
    dimensions.extend_dim_governorate(
        table, map(inputs.keyed, DATASETS), inputs.table("governorate_regions")
    )
    return dimensions.with_rebuilt_keys(table.read()).select(
        "governorate_key",
        "governorate_name",
        "region_name",
        is_new.alias("is_new"),
        "rebuilt_key",
    )


def fact_air_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Upsert hourly air pollution facts after each of two silver runs and return the final fact table."""
    return _load_facts_incrementally(InputTables(spark, data_dir), AIR, split)


def fact_solar_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Upsert hourly solar energy facts after each of two silver runs and return the final fact table."""
    return _load_facts_incrementally(InputTables(spark, data_dir), SOLAR, split)


def fact_weather_load(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Upsert daily weather facts after each of two silver runs and return the final fact table."""
    return _load_facts_incrementally(InputTables(spark, data_dir), WEATHER, split)


def gold_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run its 32 data quality tests and store failing rows; return failure counts per test."""
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    transform(warehouse, inputs.all_bronze(), inputs.lookups())
    return check_gold(warehouse)


def gold_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run its 32 data quality tests and return the stored failures with their row keys."""
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    transform(warehouse, inputs.all_bronze(), inputs.lookups())
    check_gold(warehouse)
    return read_stored_failures(warehouse)


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Build a warehouse from loads before `split`, then report an incremental run's inserts, updates and skips."""
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    transform(warehouse, inputs.all_bronze(split), inputs.lookups())
    before = Snapshot.of(warehouse)
    transform(warehouse, inputs.all_bronze(), inputs.lookups())
    return changes_between(before, Snapshot.of(warehouse))


def warehouse_dimension_rebuild(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Rebuild the dimensions and rekey the facts after two regular runs; summarise keys and facts per governorate."""
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    for loaded_before in (split, None):
        transform(warehouse, inputs.all_bronze(loaded_before), inputs.lookups())
    before = Snapshot.of(warehouse)
    rebuild_dimensions(warehouse, inputs.table("governorate_regions"))
    return key_changes_between(before, Snapshot.of(warehouse))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Build a warehouse from loads before `split`, then run a full refresh from all bronze data.

    Return each table's row count and latest timestamp.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    transform(warehouse, inputs.all_bronze(split), inputs.lookups())
    bronze = inputs.all_bronze()
    transform(warehouse, bronze, inputs.lookups(), full_refresh=True)
    return layer_summary(warehouse, bronze)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def _create_lake(inputs: InputTables) -> Lake:
    return Lake(inputs.spark, new_work_dir(inputs.spark, "lake"), inputs.files("lake"))


def _load_all_files(inputs: InputTables) -> Warehouse:
    warehouse = _create_warehouse(inputs.spark)
    load_files(warehouse, inputs.files("lake").with_new(inputs.files("inbox")))
    return warehouse


def _load_bronze_incrementally(inputs: InputTables, dataset: Dataset) -> DataFrame:
    warehouse = _create_warehouse(inputs.spark)
    for folder in ("lake", "inbox"):
        load_bronze(warehouse, dataset, inputs.files(folder))
    return (
        warehouse.bronze[dataset]
        .read()
        .selectExpr("file_name", "line_no", "load_no", *dataset.fields)
    )


def _run_silver(
    warehouse: Warehouse,
    inputs: InputTables,
    dataset: Dataset,
    loaded_before: datetime | None = None,
) -> None:
    load_silver(
        warehouse,
        dataset,
        inputs.bronze(dataset, loaded_before),
        inputs.table("city_aliases"),
    )


def _load_silver_incrementally(
    inputs: InputTables, dataset: Dataset, split: datetime
) -> DataFrame:
    warehouse = _create_warehouse(inputs.spark)
    _run_silver(warehouse, inputs, dataset, split)
    _run_silver(warehouse, inputs, dataset)
    return warehouse.silver[dataset].read().drop("transform_timestamp")


def _build_governorate_dimension(
    warehouse: Warehouse, inputs: InputTables, loaded_before: datetime | None = None
) -> None:
    keyed_dfs = (inputs.keyed(dataset, loaded_before) for dataset in DATASETS)
    dimensions.build_dim_governorate(
        warehouse.dim_governorate, keyed_dfs, inputs.table("governorate_regions")
    )


def _load_facts_incrementally(
    inputs: InputTables, dataset: Dataset, split: datetime
) -> DataFrame:
    warehouse = _create_warehouse(inputs.spark)
    run_concurrently(
        inputs.spark,
        lambda: _build_governorate_dimension(warehouse, inputs),
        lambda: dimensions.build_dim_date(warehouse.dim_date),
        lambda: _run_silver(warehouse, inputs, dataset, split),
    )
    load_fact(warehouse, dataset)
    _run_silver(warehouse, inputs, dataset)
    load_fact(warehouse, dataset)
    return warehouse.facts[dataset].read().drop("transform_timestamp", "created_at")
