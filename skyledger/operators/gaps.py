"""Gap detection for integer-indexed series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    concat,
    expr,
    inline,
    lag,
)


def find_gaps(df: DataFrame, keys: Sequence[str], step: Column) -> DataFrame:
    """Find each range of missing steps between two consecutive observed steps of a series.

    Returns `keys`, `first_missing` and `last_missing`. Every 64 steps are packed into one bitmask
    before the shuffle, so the window over adjacent bitmasks processes at most 137 rows per year of
    hourly steps, regardless of the series' row count.
    """
    masks_df = (
        df.select(*keys, step.cast("bigint").alias("step"))
        .groupBy(*keys, expr("step & -64").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(step & 63)))").alias("mask"))
    )
    present_steps = expr(
        "filter(sequence(base, base + 63), step -> bit_get(mask, int(step - base)) = 1)"
    )
    previous_max_step = lag(array_max("present")).over(
        Window.partitionBy(*keys).orderBy("base")
    )
    return (
        masks_df.withColumn("present", present_steps)
        .withColumn("previous", concat(array(previous_max_step), "present"))
        .select(*keys, inline(arrays_zip("previous", "present")))
        .filter("present - previous > 1")
        .selectExpr(
            *keys, "previous + 1 AS first_missing", "present - 1 AS last_missing"
        )
    )
