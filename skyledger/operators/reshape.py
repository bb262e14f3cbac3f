"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, inline, lit, struct

# Maximum output partitions per input partition in `repartition_small_scan`,
# so that a tiny batch does not schedule tasks across the whole cluster.
MAX_FAN_OUT = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_by_label(label_col: str, metrics: Mapping[str, Iterable[Column]]) -> Column:
    """Build a generator expression that emits one row per label, containing the label and its metrics.

    Aggregating in wide format and then unpivoting keeps the scan and the shuffle at one row per group.
    """
    structs = [
        struct(lit(label).alias(label_col), *columns)
        for label, columns in metrics.items()
    ]
    return inline(array(*structs))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into every filter it pushes down, which would re-parse
    a string for each field that is filtered on. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.select("*", explode_outer(array(expr)).alias(name))


def repartition_small_scan(
    df: DataFrame, *id_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan by its identifying columns to spread expensive parsing across cores.

    A scan with more partitions than cores already has enough parallelism and is not shuffled. If
    `df` is not itself a scan, pass its source as `scan`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, num_tasks * MAX_FAN_OUT), *id_cols)
        if 0 < num_tasks <= num_cores
        else df
    )
