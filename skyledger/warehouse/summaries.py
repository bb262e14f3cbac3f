"""Post-run warehouse summaries. Every metric is computed from the written tables in a single aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.reshape import union_all
from skyledger.session import create_literal_df
from skyledger.sources.workspace import materialize
from skyledger.warehouse.datasets import DATASETS, Dataset
from skyledger.warehouse.layout import Warehouse, union_datasets


def bronze_summary(bronze: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each bronze table's `row_count` and latest observation time (`latest_time`)."""
    return _summarize_tables(_bronze_times(bronze))


def layer_summary(
    warehouse: Warehouse, bronze: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return the `bronze_summary` metrics for the bronze, silver and gold tables."""
    tables = _bronze_times(bronze)
    for dataset in DATASETS:
        tables[f"silver_{dataset.name}"] = (
            warehouse.silver[dataset].read(),
            dataset.time_column,
        )
        tables[f"fact_{dataset.name}"] = (
            warehouse.facts[dataset].read(),
            dataset.time_column,
        )
    tables["dim_date"] = (warehouse.dim_date.read(), "date_value")
    tables["dim_governorate"] = (warehouse.dim_governorate.read(), "NULL")
    return _summarize_tables(tables)


def run_report(warehouse: Warehouse, test_results: DataFrame) -> DataFrame:
    """Count the stored rows, rejected rows and failed tests for each table."""
    stored, rejected = warehouse.gold(), {}
    for dataset in DATASETS:
        stored[f"bronze_{dataset.name}"] = warehouse.bronze[dataset].read()
        stored[f"silver_{dataset.name}"] = warehouse.silver[dataset].read()
        rejected[f"bronze_{dataset.name}"] = warehouse.quarantine[dataset].read()
        rejected[f"silver_{dataset.name}"] = warehouse.rejects[dataset].read()
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", f"'{metric}' AS figure")
        for metric, tables in (("row_count", stored), ("rejected_rows", rejected))
        for name, df in tables.items()
    ]
    failed_tests = test_results.filter("NOT passed").selectExpr(
        "table_name", "'failed_tests' AS figure"
    )
    combined_df = union_all(
        [
            *tagged_dfs,
            failed_tests,
            create_literal_df(warehouse.spark, table_name=list(stored)),
        ]
    )
    metrics = ("row_count", "rejected_rows", "failed_tests")
    return combined_df.groupBy("table_name").agg(
        *(expr(f"count_if(figure = '{name}') AS {name}") for name in metrics)
    )


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of silver, facts and the governorate dimension, for comparison across runs."""

    silver: Mapping[Dataset, DataFrame]
    facts: Mapping[Dataset, DataFrame]
    transformed_at: Mapping[Dataset, str]
    governorates: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Snapshot":
        """Capture the current state of the warehouse."""
        return cls(
            {dataset: table.read() for dataset, table in warehouse.silver.items()},
            {dataset: table.read() for dataset, table in warehouse.facts.items()},
            {
                dataset: table.marks["transformed_at"]
                for dataset, table in warehouse.silver.items()
            },
            warehouse.dim_governorate.read(),
        )


def key_changes_between(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return old and new surrogate keys and counts of kept, rekeyed and added facts per dataset and governorate.

    Facts are matched on their hash key. A governorate whose hash keys have the same count and checksum in
    both snapshots is matched in aggregate; all other facts are shuffled and joined row by row.
    """
    old_key = col("old_key")
    new_key = col("new_key")

    def select_governorate_keys(snapshot: Snapshot, key_alias: str) -> DataFrame:
        return snapshot.governorates.selectExpr(
            "governorate_name AS governorate", f"governorate_key AS {key_alias}"
        )

    def select_fact_keys(snapshot: Snapshot, key_alias: str) -> DataFrame:
        key_sql = f"governorate_key AS {key_alias}"
        return union_datasets(
            lambda dataset: snapshot.facts[dataset].selectExpr(
                f"{dataset.fact_key} AS fact_key", key_sql
            )
        )

    def compute_key_checksums(snapshot: Snapshot, key_alias: str) -> DataFrame:
        checksum = F.sum(xxhash64("fact_key").cast("decimal(20)")).alias("checksum")
        totals = (
            select_fact_keys(snapshot, key_alias)
            .groupBy("dataset", key_alias)
            .agg(count("*").alias("facts"), checksum)
        )
        return totals.join(select_governorate_keys(snapshot, key_alias), key_alias)

    def count_facts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("facts")).otherwise(0))

    join_keys = ["dataset", "governorate", "facts", "checksum"]
    checksum_matches = materialize(
        compute_key_checksums(after, "new_key").join(
            compute_key_checksums(before, "old_key"), join_keys
        )
    )
    unmatched_old = (
        select_fact_keys(before, "old_key")
        .join(checksum_matches, ["dataset", "old_key"], "left_anti")
        .distinct()
    )
    unmatched_new = select_fact_keys(after, "new_key").join(
        checksum_matches, ["dataset", "new_key"], "left_anti"
    )
    joined_facts = unmatched_new.join(
        unmatched_old, ["dataset", "fact_key"], "left"
    ).withColumn("facts", lit(1))
    counts = (
        union_all([checksum_matches, joined_facts])
        .groupBy("dataset", "new_key")
        .agg(
            count_facts_where(old_key == new_key).alias("facts_kept"),
            count_facts_where(old_key != new_key).alias("facts_rekeyed"),
            count_facts_where(old_key.isNull()).alias("facts_added"),
            F.sum("facts").alias("facts_after"),
        )
    )
    governorate_counts = counts.join(
        select_governorate_keys(after, "new_key"), "new_key"
    )
    leading_columns = ("dataset", "governorate", "old_key")
    return governorate_counts.join(
        select_governorate_keys(before, "old_key"), "governorate", "left"
    ).selectExpr(*leading_columns, f"* EXCEPT ({', '.join(leading_columns)})")


def changes_between(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count each dataset's inserts, updates and skipped facts from the incremental runs between two snapshots."""

    def tag_rows(dataset: Dataset) -> DataFrame:
        was_written = col("transform_timestamp") > timestamp_ntz_literal(
            before.transformed_at[dataset]
        )
        state = when(was_written, "written").otherwise("kept").alias("state")
        dfs = []
        for layer, old_tables, new_tables in (
            ("silver", before.silver, after.silver),
            ("fact", before.facts, after.facts),
        ):
            dfs.append(
                old_tables[dataset].selectExpr(
                    f"'{layer}' AS layer", "'before' AS state"
                )
            )
            dfs.append(new_tables[dataset].select(lit(layer).alias("layer"), state))
        return union_all(dfs)

    tagged_df = union_datasets(tag_rows)
    datasets_df = create_literal_df(
        tagged_df.sparkSession, dataset=[dataset.name for dataset in DATASETS]
    )
    count_exprs = [
        expr(f"count_if(layer = '{layer}' AND state {condition}) AS {layer}_{metric}")
        for layer in ("silver", "fact")
        for metric, condition in (
            ("before", "= 'before'"),
            ("kept", "= 'kept'"),
            ("after", "!= 'before'"),
        )
    ]
    return (
        union_all([tagged_df, datasets_df])
        .groupBy("dataset")
        .agg(*count_exprs)
        .selectExpr(
            "dataset",
            "silver_before",
            "silver_after - silver_before AS silver_inserted",
            "silver_before - silver_kept AS silver_updated",
            "silver_after",
            "fact_before",
            "fact_after - fact_before AS fact_inserted",
            "fact_before - fact_kept AS fact_updated",
            "(silver_after - silver_before) - (fact_after - fact_before) AS fact_skipped",
            "fact_after",
        )
    )


def _bronze_times(
    bronze: Mapping[Dataset, DataFrame],
) -> dict[str, tuple[DataFrame, str]]:
    return {
        f"bronze_{dataset.name}": (df, dataset.time_sql)
        for dataset, df in bronze.items()
    }


def _summarize_tables(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return one summary row per table, even if empty, given its DataFrame and observation time SQL expression."""
    tagged_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name",
            "true AS stored",
            f"CAST({time_sql} AS timestamp_ntz) AS observed",
        )
        for name, (df, time_sql) in tables.items()
    ]
    return (
        union_all(
            [
                *tagged_dfs,
                create_literal_df(tagged_dfs[0].sparkSession, table_name=list(tables)),
            ]
        )
        .groupBy("table_name")
        .agg(count("stored").alias("row_count"), F.max("observed").alias("latest_time"))
    )
