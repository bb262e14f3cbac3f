"""Aggregate expressions that supplement Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation of two non-null columns; null rather than an error if either is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        has_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def percentiles(value: Column | str) -> Column:
    """Compute an array of approximate `PERCENTILES`, using one mergeable sketch per group."""
    return percentile_approx(value, list(PERCENTILES.values()), PERCENTILE_ACCURACY)


def percentile_columns(array_col: str) -> list[str]:
    """Build SQL expressions that expand a `percentiles` array into named columns."""
    return [f"{array_col}[{index}] AS {name}" for index, name in enumerate(PERCENTILES)]


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the overall mean from per-group sums and counts. Returns null if there are no values."""
    return try_divide(F.sum(sum_col), F.sum(count_col))
