"""Declarative data quality rules: uniqueness, not-null and referential integrity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from skyledger.operators.reshape import union_all
from skyledger.session import create_literal_df

RULE_COLUMNS = ("table_name", "column_name", "rule_name")


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column. Create rules with `unique`, `not_null` and `relationship`."""

    table_name: str
    column_name: str
    rule_name: str
    parent: str | None = None

    @property
    def labels(self) -> list[str]:
        """The rule's `RULE_COLUMNS` as SQL literals."""
        return [f"'{getattr(self, name)}' AS {name}" for name in RULE_COLUMNS]


def unique(table: str, column: str) -> Rule:
    """Create a rule that fails once for each duplicated non-null value."""
    return Rule(table, column, "unique")


def not_null(table: str, column: str) -> Rule:
    """Create a rule that fails for each row where the column is null."""
    return Rule(table, column, "not_null")


def relationship(table: str, column: str, parent: str) -> Rule:
    """Create a rule that fails for each row whose non-null value is missing from the parent's same-named column."""
    return Rule(table, column, "relationships", parent)


def find_failing_rows(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    trace_exprs: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per failure with the rule, `failing_value`, `occurrences` and the `failing_row` as JSON.

    `trace_exprs` maps table names to SQL expressions for extra columns that help locate a failing row.
    All not-null and relationship rules on a table are evaluated in a single scan.
    """
    dfs = [
        _find_duplicate_values(tables[rule.table_name], rule)
        for rule in rules
        if rule.rule_name == "unique"
    ]
    for name in tables:
        row_rules = [
            rule
            for rule in rules
            if rule.table_name == name and rule.rule_name != "unique"
        ]
        if row_rules:
            dfs.append(
                _find_row_violations(
                    tables[name], row_rules, tables, (trace_exprs or {}).get(name, ())
                )
            )
    return union_all(dfs)


def summarize_rule_results(failures_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of `failures` and whether it `passed`."""
    columns = {name: [getattr(rule, name) for rule in rules] for name in RULE_COLUMNS}
    rules_df = create_literal_df(failures_df.sparkSession, **columns)
    return (
        union_all(
            [rules_df, failures_df.select(*RULE_COLUMNS, lit(True).alias("failed"))]
        )
        .groupBy(*RULE_COLUMNS)
        .agg(count("failed").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _find_duplicate_values(df: DataFrame, rule: Rule) -> DataFrame:
    dupes_df = (
        df.groupBy(rule.column_name)
        .count()
        .filter(f"count > 1 AND `{rule.column_name}` IS NOT NULL")
    )
    value = f"string(`{rule.column_name}`) AS failing_value"
    return dupes_df.selectExpr(
        *rule.labels,
        value,
        "count AS occurrences",
        _failing_row_json_sql([rule.column_name, "count"]),
    )


def _find_row_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    trace_exprs: Sequence[str],
) -> DataFrame:
    row_json = _failing_row_json_sql(df.columns)
    checks = []
    for index, rule in enumerate(rules):
        column = f"`{rule.column_name}`"
        parent_key = f"parent_{index}"
        is_violation = f"{column} IS NULL"
        if rule.parent:
            parent_keys_df = (
                tables[rule.parent].selectExpr(f"{column} AS {parent_key}").distinct()
            )
            df = df.join(parent_keys_df, expr(f"{column} = {parent_key}"), "left")
            is_violation = f"{column} IS NOT NULL AND {parent_key} IS NULL"
        checks.append(
            f"IF({is_violation}, struct({', '.join(rule.labels)}, string({column}) AS failing_value), NULL)"
        )
    checks_sql = ", ".join(checks)
    failing_df = df.filter(f"coalesce({checks_sql}) IS NOT NULL")
    return failing_df.selectExpr(
        f"inline(array_compact(array({checks_sql})))",
        "1L AS occurrences",
        *trace_exprs,
        row_json,
    )


def _failing_row_json_sql(columns: Sequence[str]) -> str:
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return f"to_json(struct({quoted_cols}), map('ignoreNullFields', 'false')) AS failing_row"
