"""Deterministic k-means that iterates until the cluster assignments converge.

MLlib's k-means seeds by partition, stops at a tolerance and may leave clusters empty. Here the
result depends only on the input points. Each iteration is one aggregation that returns at most k rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from skyledger.session import cached
from skyledger.sources.workspace import materialize

Point = tuple[float, ...]

# Use fixed-point coordinates so that their sums do not depend on row order.
_DECIMALS = 9
_FIXED_POINT = f"decimal(18, {_DECIMALS})"


def cluster(df: DataFrame, features: Sequence[str], num_clusters: int) -> DataFrame:
    """Add each row's 1-based cluster ID (`group`) and its `distance` to that cluster's centroid.

    Features are standardised first. The result has `num_clusters` non-empty clusters, or one per
    distinct point if there are fewer, and every row is assigned to its nearest centroid.
    """
    scaled_cols = [f"{name}_standard" for name in features]
    points_df = _standardise(materialize(df), features, scaled_cols)
    with cached(points_df.select(*scaled_cols)) as coordinates_df:
        centroids = _fit_centroids(coordinates_df, num_clusters)
    return _assign_clusters(
        points_df, scaled_cols, centroids or [(0.0,) * len(scaled_cols)]
    ).drop(*scaled_cols)


def _standardise(
    df: DataFrame, features: Sequence[str], scaled_cols: Sequence[str]
) -> DataFrame:
    stats = df.agg(*(struct(avg(name), stddev_pop(name)) for name in features)).first()
    scaled_exprs = {}
    for name, scaled_col, (mean, stddev) in zip(features, scaled_cols, stats):
        has_variance = round(stddev or 0.0, _DECIMALS) > 0
        scaled_exprs[scaled_col] = (
            F.round((col(name) - mean) / stddev, _DECIMALS)
            if has_variance
            else lit(0.0)
        )
    return df.withColumns(scaled_exprs)


def _fit_centroids(points_df: DataFrame, num_clusters: int) -> list[Point]:
    """Run Lloyd's algorithm from the global mean, seeding each missing centroid at the farthest point."""
    cols = points_df.columns
    means = [avg(col(name).cast(_FIXED_POINT)).cast("double") for name in cols]
    centroids, visited = [(0.0,) * len(cols)], set()
    while centroids:
        if tuple(centroids) in visited:
            raise ArithmeticError(
                "Rounding makes the centres move in a circle, so no grouping is stable."
            )
        visited.add(tuple(centroids))
        assigned_df = _assign_clusters(points_df, cols, centroids)
        if len(centroids) < num_clusters:
            farthest = (
                assigned_df.filter("distance > 0")
                .orderBy(desc("distance"), *cols)
                .select(*cols)
                .first()
            )
            if farthest:
                centroids.append(tuple(farthest))
                continue
        new_centroids = sorted(
            tuple(row)
            for row in assigned_df.groupBy("group").agg(*means).drop("group").collect()
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _assign_clusters(
    points_df: DataFrame, scaled_cols: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(scaled_cols, centroid)
        )

    sq_distances = array(
        *(expr(squared_distance_sql(centroid)) for centroid in centroids)
    )
    min_sq_distance = array_min(sq_distances)
    return points_df.withColumns(
        {
            "group": array_position(sq_distances, min_sq_distance).cast("int"),
            "distance": sqrt(min_sq_distance),
        }
    )
