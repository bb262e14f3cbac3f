"""Audits of historical data: load results, the effects of cleaning, and completeness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import star
from skyledger.plans.inputs import FIRST_RUN_CUTOFF, InputTables
from skyledger.sources.workspace import materialize, new_work_dir
from skyledger.warehouse import audits
from skyledger.warehouse.datasets import AIR, Dataset
from skyledger.warehouse.dimensions import generate_calendar
from skyledger.warehouse.layout import Warehouse, union_datasets
from skyledger.warehouse.summaries import bronze_summary


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze table's row count and latest observation, as a first check after a load."""
    return bronze_summary(InputTables(spark, data_dir).all_bronze())


def bronze_daily_counts(
    spark: SparkSession, data_dir: str, year: int = 2025, days: int = 10
) -> DataFrame:
    """Count air pollution rows for the latest days of a year, to verify that an incremental load arrived."""
    return audits.newest_daily_counts(
        InputTables(spark, data_dir).bronze(AIR), AIR, year, days
    )


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and fill values in every column of the three bronze tables."""
    inputs = InputTables(spark, data_dir)
    profile_df = union_datasets(
        lambda dataset: audits.null_profile(inputs.bronze(dataset), dataset)
    )
    return profile_df.selectExpr(
        "'bronze_' || dataset AS table_name", "* EXCEPT (dataset)"
    )


def bronze_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple bronze rows after name normalization, separating duplicates from conflicts."""
    inputs = InputTables(spark, data_dir)
    aliases_df = inputs.table("city_aliases")
    return union_datasets(
        lambda dataset: audits.key_collisions(
            inputs.bronze(dataset), aliases_df, dataset
        )
    )


def load_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's bronze rows as rejected, superseded or current in silver."""
    inputs = InputTables(spark, data_dir)
    aliases_df = inputs.table("city_aliases")
    return union_datasets(
        lambda dataset: audits.load_lineage(inputs.bronze(dataset), aliases_df, dataset)
    )


def city_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw city name with the governorate and region it maps to, to find missing aliases."""
    inputs = InputTables(spark, data_dir)
    lookups = inputs.lookups()
    return union_datasets(
        lambda ds: audits.city_name_mappings(
            inputs.bronze(ds), lookups.aliases, lookups.regions, ds
        )
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing hours or days within each governorate's history, to plan backfills."""
    inputs = InputTables(spark, data_dir)
    return union_datasets(
        lambda dataset: audits.find_series_gaps(inputs.keyed(dataset), dataset)
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reporting governorates for each day in the date dimension that has data."""
    inputs = InputTables(spark, data_dir)

    def get_observation_dates(dataset: Dataset) -> DataFrame:
        return inputs.keyed(dataset).selectExpr(
            "governorate", f"date({dataset.time_column}) AS date_value"
        )

    return star.calendar_coverage(
        union_datasets(get_observation_dates), generate_calendar(spark)
    )


def fact_orphan_rows(
    spark: SparkSession, data_dir: str, dimension_built: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Write the silver keys missing from a stale governorate dimension or from the date dimension.

    Returns their counts and time ranges.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    snapshot_df = union_datasets(
        lambda dataset: inputs.keyed(dataset, dimension_built).select("governorate")
    )
    governorates_df = materialize(
        snapshot_df.selectExpr("governorate AS governorate_name").distinct()
    )
    dates_df = generate_calendar(spark)

    def find_orphans(dataset: Dataset) -> DataFrame:
        return audits.find_orphan_rows(
            inputs.keyed(dataset), dataset, governorates_df, dates_df
        )

    # Deduplicate after the joins, so that only the few orphan rows are shuffled.
    warehouse.orphans.overwrite(union_datasets(find_orphans).distinct())
    return audits.orphan_summary(warehouse.orphans.read())
