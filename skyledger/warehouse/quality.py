"""Data quality checks for the star schema."""

from pyspark.sql import DataFrame

from skyledger.operators.rules import (
    RULE_COLUMNS,
    Rule,
    find_failing_rows,
    not_null,
    relationship,
    summarize_rule_results,
    unique,
)
from skyledger.warehouse.datasets import DATASETS, Dataset
from skyledger.warehouse.layout import Warehouse


def _primary_key_rules(table: str, column: str) -> list[Rule]:
    return [unique(table, column), not_null(table, column)]


def _foreign_key_rules(table: str, column: str, parent_table: str) -> list[Rule]:
    return [not_null(table, column), relationship(table, column, parent_table)]


def _fact_rules(dataset: Dataset) -> list[Rule]:
    table = f"fact_{dataset.name}"
    return [
        *_primary_key_rules(table, dataset.fact_key),
        *_foreign_key_rules(table, "governorate_key", "dim_governorate"),
        *_foreign_key_rules(table, "date_key", "dim_date"),
        not_null(table, dataset.time_column),
    ]


GOLD_RULES = (
    *_primary_key_rules("dim_governorate", "governorate_key"),
    *_primary_key_rules("dim_governorate", "governorate_name"),
    not_null("dim_governorate", "region_name"),
    *_primary_key_rules("dim_date", "date_key"),
    *_primary_key_rules("dim_date", "date_value"),
    not_null("dim_date", "year"),
    not_null("dim_date", "season"),
    *(rule for dataset in DATASETS for rule in _fact_rules(dataset)),
)
# Columns used to trace a failure back to its source row.
_TRACE_COLUMNS = {
    "dim_governorate": ["string(governorate_key) AS row_key"],
    "dim_date": ["string(date_key) AS row_key"],
    **{
        f"fact_{dataset.name}": [
            f"{dataset.fact_key} AS row_key",
            "governorate_key",
            f"CAST({dataset.time_column} AS timestamp_ntz) AS obs_time",
        ]
        for dataset in DATASETS
    },
}


def check_gold(warehouse: Warehouse) -> DataFrame:
    """Evaluate all `GOLD_RULES`, store the failing rows, and return one result per rule."""
    warehouse.test_failures.overwrite(
        find_failing_rows(warehouse.gold(), GOLD_RULES, _TRACE_COLUMNS)
    )
    return summarize_rule_results(warehouse.test_failures.read(), GOLD_RULES)


def read_stored_failures(warehouse: Warehouse) -> DataFrame:
    """Read the last check's failures with their row keys; uniqueness failures use the duplicate value as the key."""
    row_key = "IF(rule_name = 'unique', failing_value, row_key) AS row_key"
    detail_columns = ("failing_value", "occurrences", "governorate_key", "obs_time")
    return warehouse.test_failures.read().selectExpr(
        *RULE_COLUMNS, row_key, *detail_columns
    )
