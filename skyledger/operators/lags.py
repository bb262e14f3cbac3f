"""Time series lags based on exact time offsets rather than row offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, first, floor, sequence

from skyledger.functions.times import to_epoch_hour

# Length of the blocks a series is partitioned into, as a multiple of the longest lag.
LAGS_PER_BLOCK = 30


def with_hourly_lags(
    df: DataFrame, key: str, time_col: str, value_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add one column per lag with the key's `value_col` exactly that many wall-clock hours earlier, or null.

    Rows must be unique by `key` and `time_col`. To bound window size, each series is split into blocks of
    hours, and each block's trailing rows are replicated into the next. Windows are also partitioned by
    minute and second, so each holds at most one row per hour.
    """
    max_lag = max(lags.values())
    block_hours = max_lag * LAGS_PER_BLOCK
    hour = col("series_hour")
    block_id = floor(hour / block_hours)
    indexed_df = df.withColumns(
        {
            "series_hour": to_epoch_hour(time_col),
            "past_the_hour": expr(
                f"minute({time_col}) * 60 + extract(SECOND FROM {time_col})"
            ),
        }
    )
    blocks_df = indexed_df.withColumn(
        "block", explode(sequence(block_id, floor((hour + max_lag) / block_hours)))
    )
    window = Window.partitionBy(key, "block", "past_the_hour").orderBy(hour)
    lag_exprs = {
        name: first(value_col).over(window.rangeBetween(-hours, -hours))
        for name, hours in lags.items()
    }
    return (
        blocks_df.withColumns(lag_exprs)
        .filter(col("block") == block_id)
        .select(*df.columns, *lags)
    )
