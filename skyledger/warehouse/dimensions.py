"""Conformed date and governorate dimensions shared by all three fact tables."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from skyledger.functions.times import (
    next_monotonic_timestamp,
    season,
    timestamp_ntz_literal,
)
from skyledger.operators.ranking import number_distinct_rows
from skyledger.operators.reshape import union_all
from skyledger.sources.table import Table

FIRST_DAY = date(1981, 1, 1)
LAST_DAY = date(2030, 12, 31)
# Days of the week are numbered from Sunday = 0, so 6 is Saturday.
WEEKEND_DAYS = (6,)
DEFAULT_REGION = "Other"


def generate_calendar(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    weekend: Collection[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Generate one date dimension row per day from `start_date` to `end_date` inclusive, with ISO week numbers."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS date_value"
    ).selectExpr(
        "year(date_value) * 10000 + month(date_value) * 100 + day(date_value) AS date_key",
        "date_value",
        "year(date_value) AS year",
        "quarter(date_value) AS quarter",
        "month(date_value) AS month",
        "monthname(date_value) AS month_name",
        "day(date_value) AS day",
        "dayofweek(date_value) - 1 AS day_of_week",
        "dayname(date_value) AS day_name",
        "weekofyear(date_value) AS week_of_year",
    )
    return days.withColumns(
        {
            "is_weekend": col("day_of_week").isin(*weekend),
            "season": season("date_value"),
        }
    )


def build_dim_date(table: Table, *, full_refresh: bool = False) -> None:
    """Build the date dimension if it does not exist or `full_refresh` is set."""
    if full_refresh or not table.exists:
        table.overwrite(
            generate_calendar(table.spark).withColumn(
                "created_at", timestamp_ntz_literal(next_monotonic_timestamp(None))
            )
        )


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region_name` from the lookup, using 'Other' for unmatched governorates and null for null ones."""
    region = when(
        col("governorate").isNotNull(), coalesce("region_name", lit(DEFAULT_REGION))
    )
    return df.join(regions, "governorate", "left").select(
        *df.columns, region.alias("region_name")
    )


def build_dim_governorate(
    table: Table,
    silver_dfs: Iterable[DataFrame],
    regions: DataFrame,
    *,
    full_refresh: bool = False,
) -> None:
    """Build the governorate dimension if it does not exist or `full_refresh` is set.

    Surrogate keys start at 1 and follow the names' code point order, so a rebuild can change them if names were added.
    """
    if full_refresh or not table.exists:
        timestamp = next_monotonic_timestamp(table.marks.get("updated_at"))
        table.overwrite(
            _build_dimension_rows(
                _get_distinct_governorates(silver_dfs), regions, 0, timestamp
            ),
            {"built_at": timestamp, "updated_at": timestamp},
        )


def extend_dim_governorate(
    table: Table, silver_dfs: Iterable[DataFrame], regions: DataFrame
) -> None:
    """Append new governorates with the next available surrogate keys, leaving existing keys unchanged."""
    existing = table.read().withColumnRenamed("governorate_name", "governorate")
    max_key = existing.agg(F.max("governorate_key")).first()[0] or 0
    timestamp = next_monotonic_timestamp(table.marks["updated_at"])
    new_rows = _build_dimension_rows(
        _get_distinct_governorates(silver_dfs).join(
            existing, "governorate", "left_anti"
        ),
        regions,
        max_key,
        timestamp,
    )
    if not new_rows.isEmpty():
        table.append(new_rows, {"updated_at": timestamp})


def with_rebuilt_keys(dimension: DataFrame) -> DataFrame:
    """Add `rebuilt_key`, the surrogate key a full refresh would assign, to preview which keys would change."""
    return dimension.join(
        number_distinct_rows(dimension.select("governorate_name"), "rebuilt_key"),
        "governorate_name",
    )


def _get_distinct_governorates(silver_dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.select("governorate") for df in silver_dfs).distinct()


def _build_dimension_rows(
    governorates: DataFrame, regions: DataFrame, key_offset: int, timestamp: str
) -> DataFrame:
    return with_region(number_distinct_rows(governorates, "position"), regions).select(
        (col("position") + key_offset).alias("governorate_key"),
        col("governorate").alias("governorate_name"),
        "region_name",
        timestamp_ntz_literal(timestamp).alias("created_at"),
        timestamp_ntz_literal(timestamp).alias("updated_at"),
    )
