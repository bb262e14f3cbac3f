"""Audit reports on how bronze rows are processed and where historical data is missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from skyledger.functions.measures import FILL_VALUE
from skyledger.functions.times import (
    DAY,
    to_epoch_hour,
    timestamp_ntz_literal,
    timestamp_ntz_from_epoch,
)
from skyledger.operators.gaps import find_gaps
from skyledger.operators.reshape import union_all
from skyledger.sources.workspace import materialize
from skyledger.warehouse.datasets import Dataset
from skyledger.warehouse.dimensions import with_region
from skyledger.warehouse.silver import (
    with_silver_key,
    rejection_reason,
    get_valid_rows,
    with_governorate,
)


def null_profile(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count total rows, nulls and fill values for each source column in a single scan."""

    def build_counts_sql(name: str) -> str:
        fill_count_sql = (
            f"count_if({name} = {FILL_VALUE})" if name in dataset.measures else "0L"
        )
        return f"struct(count(*) AS row_count, count(*) - count({name}) AS null_count, {fill_count_sql} AS fill_count)"

    wide_df = bronze.selectExpr(
        *(f"{build_counts_sql(name)} AS {name}" for name in dataset.fields)
    )
    return wide_df.unpivot([], None, "column_name", "counts").select(
        "column_name", "counts.*"
    )


def newest_daily_counts(
    bronze: DataFrame, dataset: Dataset, year: int, num_days: int
) -> DataFrame:
    """Return row counts for the latest `num_days` dates with data in `year`, as a sanity check after a load."""
    obs_time = expr(dataset.time_sql)
    in_year = (obs_time >= timestamp_ntz_literal(f"{year}-01-01")) & (
        obs_time < timestamp_ntz_literal(f"{year + 1}-01-01")
    )
    by_date = bronze.filter(in_year).groupBy(obs_time.cast("date").alias("obs_date"))
    return (
        by_date.agg(count("*").alias("row_count"))
        .orderBy(desc("obs_date"))
        .limit(num_days)
    )


def city_name_mappings(
    bronze: DataFrame, aliases: DataFrame, regions: DataFrame, dataset: Dataset
) -> DataFrame:
    """List each raw city name with its row count, normalization outcome, governorate and region."""
    city_counts = bronze.groupBy("city").agg(count("*").alias("row_count"))
    outcome = (
        when(col("city").isNull(), "missing")
        .when(col("governorate").isNull(), "rejected")
        .when(col("aliased"), "aliased")
        .otherwise("kept")
    )
    mapped = with_governorate(city_counts, aliases, dataset)
    return with_region(
        mapped.select("city", "row_count", outcome.alias("outcome"), "governorate"),
        regions,
    )


def load_lineage(bronze: DataFrame, aliases: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the rows of each load that are rejected, superseded or current in silver."""
    loaded_rows = with_silver_key(bronze, aliases, dataset).select(
        "load_timestamp",
        coalesce(rejection_reason(dataset), lit("valid")).alias("fate"),
    )
    current_rows = (
        get_valid_rows(bronze, aliases, dataset)
        .groupBy(*dataset.key)
        .agg(F.max("load_timestamp").alias("load_timestamp"))
        .selectExpr("load_timestamp", "'current' AS fate")
    )
    status = col("fate")
    return (
        union_all([loaded_rows, current_rows])
        .groupBy("load_timestamp")
        .agg(
            count_if(status != "current").alias("rows_loaded"),
            count_if(status == "place").alias("rejected_place"),
            count_if(status == "time").alias("rejected_time"),
            (count_if(status == "valid") - count_if(status == "current")).alias(
                "superseded_rows"
            ),
            count_if(status == "current").alias("current_rows"),
        )
    )


def key_collisions(
    bronze: DataFrame, aliases: DataFrame, dataset: Dataset
) -> DataFrame:
    """Find duplicate keys and count their distinct loads, city spellings and sets of measure values.

    Three distinct counts expand the input threefold, so a first pass over the key columns finds the
    duplicates and only their rows are aggregated. Materializing those keys gives Spark their size, so it
    can broadcast them if they are small, or split skewed partitions otherwise.
    """
    valid_rows = get_valid_rows(bronze, aliases, dataset)
    duplicate_keys = materialize(
        valid_rows.groupBy(*dataset.key)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    return (
        valid_rows.join(duplicate_keys, dataset.key)
        .groupBy(
            "governorate",
            col(dataset.time_column).cast("timestamp_ntz").alias("obs_time"),
            "row_count",
        )
        .agg(
            count_distinct("load_timestamp").alias("load_count"),
            count_distinct("city").alias("spelling_count"),
            count_distinct(struct(*dataset.measures)).alias("version_count"),
        )
    )


def find_series_gaps(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Find ranges of missing hours or days per governorate. `df` must have the silver key columns."""
    step_seconds = int(dataset.step.total_seconds())
    step_index = (
        unix_date(dataset.time_column)
        if dataset.step == DAY
        else to_epoch_hour(dataset.time_column)
    )
    first_missing = col("first_missing")
    last_missing = col("last_missing")
    return find_gaps(df, ["governorate"], step_index).select(
        "governorate",
        timestamp_ntz_from_epoch(first_missing * step_seconds).alias("gap_start"),
        timestamp_ntz_from_epoch(last_missing * step_seconds).alias("gap_end"),
        (last_missing - first_missing + 1).alias("missing_steps"),
    )


def find_orphan_rows(
    silver: DataFrame, dataset: Dataset, dim_governorate: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return the keys of silver rows with no matching dimension row, once per `missing_dimension`.

    The only dimension columns required are `governorate_name` and `date_value`.
    """
    missing_dimensions_sql = "array(nvl2(governorate_name, NULL, 'governorate'), nvl2(date_value, NULL, 'date'))"
    return (
        silver.join(
            dim_governorate.select("governorate_name"),
            expr("governorate = governorate_name"),
            "left",
        )
        .join(
            broadcast(dim_date.select("date_value")),
            expr(f"date({dataset.time_column}) = date_value"),
            "left",
        )
        .filter("governorate_name IS NULL OR date_value IS NULL")
        .selectExpr(
            "governorate",
            f"CAST({dataset.time_column} AS timestamp_ntz) AS obs_time",
            f"explode({missing_dimensions_sql}) AS missing_dimension",
        )
        .filter("missing_dimension IS NOT NULL")
    )


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Return the count and date range of orphan rows per dataset, governorate and missing dimension."""
    return orphans.groupBy("dataset", "governorate", "missing_dimension").agg(
        count("*").alias("orphan_rows"),
        F.min("obs_time").cast("date").alias("first_date"),
        F.max("obs_time").cast("date").alias("last_date"),
    )
