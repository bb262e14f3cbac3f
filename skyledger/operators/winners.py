"""Deduplication to one row per key.

These operators use aggregations rather than windows to tolerate skew: partial aggregation leaves one row per
key per task before the shuffle, so a hot key costs no more than any other. They also work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_cols` values for each key. Nulls sort lowest.

    Ties are broken by the highest values in the remaining columns, compared from left to right.
    """
    return _select_row_per_key(df, keys, order_cols, "max")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_cols` values for each key; the counterpart of `max_row_per_key`."""
    return _select_row_per_key(df, keys, order_cols, "min")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    struct_fields = ", ".join(f"`{name}`" for name in (*order_cols, *tiebreak_cols))
    deduped_df = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({struct_fields})) AS winner")
    )
    return deduped_df.selectExpr(
        *(f"`{name}`" if name in keys else f"winner.`{name}`" for name in df.columns)
    )
