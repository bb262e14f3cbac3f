"""Bucketing of measures into labelled ranges, such as categories and threshold colours."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Labels alternating with ascending boundaries, for example ("Dry", 30, "Comfortable", 60, "Humid").
Scale = tuple[str | float, ...]


def bucketize(
    value: Column,
    scale: Scale,
    *,
    upper_inclusive: bool = False,
    missing: str | None = None,
) -> Column:
    """Return the label of the bucket containing `value`, or `missing` if it is null.

    A value on a boundary falls in the upper bucket, or in the lower one if `upper_inclusive` is set.
    """
    labels, boundaries = scale[::2], scale[1::2]
    if len(labels) != len(boundaries) + 1 or list(boundaries) != sorted(
        set(boundaries)
    ):
        raise ValueError(
            f"A scale alternates labels and rising borders, and ends in a label: {scale}"
        )
    result = when(value.isNull(), lit(missing))
    for label, boundary in zip(labels, boundaries):
        result = result.when(
            value <= boundary if upper_inclusive else value < boundary, label
        )
    return result.otherwise(labels[-1])
