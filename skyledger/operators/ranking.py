"""Scalable exact ranking and row numbering.

A plain ranking window sorts each group in a single task. Here the distinct values are range-partitioned
into slices, ranked within each slice, and offset by the row count of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from skyledger.sources.workspace import materialize

# Metric values that are equal to this many decimal places are tied.
RANK_DECIMALS = 6
# Digits beyond these depend on summation order. Round them off first so they cannot flip a halfway value.
_RELIABLE_DECIMALS = 9


def number_distinct_rows(
    df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and number them in ascending order, starting at 1, in `output_col`.

    Numbering restarts for each combination of the `within` columns, which must be non-null.
    """
    order_cols = [name for name in df.columns if name not in within]
    counts_df = df.distinct().withColumns({"figure": lit(output_col), "count": lit(1)})
    return _rank_values(counts_df, [*within, "figure"], order_cols).select(
        *df.columns, col("rank").alias(output_col)
    )


def add_ranks(
    df: DataFrame, metrics: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add one rank column per metric: 1 plus the number of rows with a lower value, or null for a null value.

    Input rows must be distinct. Negate a metric to rank in descending order. Ranking is partitioned by the
    non-null `within` columns. All metrics are ranked in one pass, with tied rows aggregated into one value.
    """
    rounded_metrics = {
        name: F.round(F.round(value.cast("double"), _RELIABLE_DECIMALS), RANK_DECIMALS)
        for name, value in metrics.items()
    }
    unpivoted_df = materialize(df.withColumns(rounded_metrics)).unpivot(
        df.columns, list(metrics), "figure", "value"
    )
    group_cols = [*within, "figure"]
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL").groupBy(*group_cols, "value").count()
    )
    return (
        unpivoted_df.join(
            _rank_values(counts_df, group_cols, ["value"]),
            [*group_cols, "value"],
            "left",
        )
        .groupBy(*df.columns)
        .agg(
            *(
                expr(f"max(rank) FILTER (WHERE figure = '{name}') AS {name}")
                for name in metrics
            )
        )
    )


def _rank_values(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute the `rank` of each distinct `order_cols` value within its group, given each value's `count`."""
    # Range boundaries are sampled, so materialize the slices to keep both downstream branches consistent.
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    count = col("count")
    slice_counts_df = sliced_df.groupBy(*group_cols, "slice").agg(
        F.sum(count).alias("count")
    )
    slice_offset = (
        F.sum(count).over(Window.partitionBy(*group_cols).orderBy("slice")) - count
    )
    offset_in_slice = (
        F.sum(count).over(Window.partitionBy(*group_cols, "slice").orderBy(*order_cols))
        - count
    )
    return (
        sliced_df.withColumn("ahead", offset_in_slice)
        .join(
            slice_counts_df.select(
                *group_cols, "slice", slice_offset.alias("slice_start")
            ),
            [*group_cols, "slice"],
        )
        .selectExpr(*group_cols, *order_cols, "slice_start + ahead + 1 AS rank")
    )
