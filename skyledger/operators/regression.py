"""Per-group linear models, all fitted in a single aggregation.

MLlib fits one model per job, which does not scale to thousands of places. Here tasks accumulate each
group's normal equations, reducing a group of any size to one small matrix that is solved within its row.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.sources.workspace import materialize

# Gauss-Jordan elimination of `equations`. The system is positive definite, so no row swaps are needed.
_GAUSS_JORDAN_SQL = """
    aggregate(
        sequence(0, size(equations) - 1),
        equations,
        (matrix, p) -> transform(matrix, (line, i) -> zip_with(
            line, matrix[p], (own, pivot) -> IF(i = p, own / line[p], own - line[p] * pivot / matrix[p][p])
        )),
        solved -> transform(solved, line -> element_at(line, -1))
    )
"""


@dataclass(frozen=True)
class GroupModels:
    """Fitted `weights` for each group with training data, and `pooled` fallback weights for unseen groups."""

    key: str
    features: tuple[str, ...]
    pooled: tuple[float, ...]
    groups: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. The input must contain the key and feature columns."""
        terms = (
            f"coalesce(weights[{i}], {self.pooled[i]!r}D) * {feature}"
            for i, feature in enumerate(self.features)
        )
        joined_df = df.join(self.groups, self.key, "left")
        return joined_df.withColumn(output_col, expr(" + ".join(terms))).drop("weights")


def fit_per_group(
    df: DataFrame,
    key: str,
    target: str,
    penalties: Mapping[str, float],
    unshared: Collection[str] = (),
) -> GroupModels:
    """Fit a ridge regression per group of `target` on the feature columns named in `penalties`.

    A pooled model is fitted to all rows first. Each group's weights are then shrunk towards it, more
    strongly for features with a higher (positive) penalty, so small groups rely more on the pooled fit.
    The weights of `unshared` features are shrunk towards zero instead.
    Rows with a null, NaN or infinite value are excluded from training.
    """
    features = tuple(penalties)
    columns = (*features, target)
    index_pairs = [(i, j) for i in range(len(features)) for j in range(i, len(columns))]
    sums_df = materialize(
        df.filter(f"abs({' + '.join(columns)}) < double('inf')")
        .groupBy(key)
        .agg(
            *(
                expr(f"sum(double({columns[i]}) * {columns[j]}) AS sum_{i}_{j}")
                for i, j in index_pairs
            )
        )
    )
    totals_df = sums_df.selectExpr(
        *(f"coalesce(sum(sum_{i}_{j}), 0) AS sum_{i}_{j}" for i, j in index_pairs)
    )
    pooled_weights = tuple(
        _solve_ridge(totals_df, penalties, (0.0,) * len(features)).first().weights
    )
    prior = tuple(
        0.0 if feature in unshared else weight
        for feature, weight in zip(features, pooled_weights)
    )
    return GroupModels(
        key,
        features,
        pooled_weights,
        _solve_ridge(sums_df, penalties, prior).select(key, "weights"),
    )


def _solve_ridge(
    df: DataFrame, penalties: Mapping[str, float], prior: tuple[float, ...]
) -> DataFrame:
    """Solve (X'X + P) w = X'y + P prior, where P is the diagonal penalty matrix, and add w as `weights`."""
    rows = []
    for i, penalty in enumerate(penalties.values()):
        entries = [f"sum_{min(i, j)}_{max(i, j)}" for j in range(len(prior) + 1)]
        entries[i] += f" + {float(penalty)!r}D"
        entries[-1] += f" + {penalty * prior[i]!r}D"
        rows.append(f"array({', '.join(entries)})")
    return df.withColumn("equations", expr(f"array({', '.join(rows)})")).withColumn(
        "weights", expr(_GAUSS_JORDAN_SQL)
    )
