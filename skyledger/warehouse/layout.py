"""Warehouse table definitions and storage layout."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.reshape import union_all
from skyledger.sources.table import ROWS_PER_FILE, Table
from skyledger.warehouse.datasets import DATASETS, Dataset

PARTITION_PERIODS = ("year", "quarter", "month", "week")

# The load timestamp in ISO 8601 basic format, e.g. 20250131T235959.5.
_LOAD_PARTITION_SQL = "translate(string(load_timestamp), ' -:', 'T')"
# Unlike Snappy, zstd halves the size of the hexadecimal keys that make up much of a fact table.
_CODEC = "zstd"


class Warehouse:
    """All tables under one root, in the namespaces `bronze`, `silver`, `gold` and `audit`.

    Bronze is partitioned by load; silver and fact tables by observation `period`, which cannot change
    once the tables exist. Each period is sorted by key and split into files of at most `rows_per_file` rows, and an
    upsert rewrites only the files that contain an updated key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "year",
        rows_per_file: int = ROWS_PER_FILE,
    ):
        if period not in PARTITION_PERIODS:
            raise ValueError(
                f"The period has to be one of {PARTITION_PERIODS}, not {period!r}."
            )

        def make_partitioned_table(
            prefix: str, dataset: Dataset, location_column: str
        ) -> Table:
            path = f"{root}/{prefix}_{dataset.name}"
            time_column = dataset.time_column
            return Table(
                spark,
                path,
                f"trunc({time_column}, '{period}')",
                (location_column, time_column),
                "period",
                rows_per_file,
                _CODEC,
            )

        self.spark = spark
        self.bronze = {
            d: Table(spark, f"{root}/bronze/bronze_{d.name}", _LOAD_PARTITION_SQL)
            for d in DATASETS
        }
        self.quarantine = {
            d: Table(spark, f"{root}/bronze/quarantine_{d.name}", _LOAD_PARTITION_SQL)
            for d in DATASETS
        }
        self.load_history = {
            d: Table(spark, f"{root}/bronze/load_history_{d.name}") for d in DATASETS
        }
        self.silver = {
            d: make_partitioned_table("silver/silver", d, "governorate")
            for d in DATASETS
        }
        self.rejects = {
            d: Table(spark, f"{root}/silver/rejects_{d.name}") for d in DATASETS
        }
        self.dim_date = Table(spark, f"{root}/gold/dim_date")
        self.dim_governorate = Table(spark, f"{root}/gold/dim_governorate")
        self.retired_keys = Table(spark, f"{root}/gold/retired_governorate_keys")
        self.facts = {
            d: make_partitioned_table("gold/fact", d, "governorate_key")
            for d in DATASETS
        }
        self.test_failures = Table(spark, f"{root}/audit/test_failures")
        self.orphans = Table(spark, f"{root}/audit/orphans")

    def gold(self) -> dict[str, DataFrame]:
        """Read the star schema tables, keyed by name."""
        facts = {
            f"fact_{dataset.name}": table.read()
            for dataset, table in self.facts.items()
        }
        return {
            "dim_date": self.dim_date.read(),
            "dim_governorate": self.dim_governorate.read(),
            **facts,
        }

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        groups = (
            self.bronze,
            self.quarantine,
            self.load_history,
            self.silver,
            self.rejects,
            self.facts,
        )
        tables = [table for group in groups for table in group.values()]
        tables += [
            self.dim_date,
            self.dim_governorate,
            self.retired_keys,
            self.test_failures,
            self.orphans,
        ]
        return {table.name: table for table in tables if table.exists}


def list_partitions_loaded_after(table: Table, timestamp: str | None) -> list[str]:
    """List the partitions of a bronze or quarantine table loaded after `timestamp`, or all if none is given."""
    since = datetime.fromisoformat(timestamp) if timestamp else datetime.min
    return [
        partition
        for partition in table.partitions
        if datetime.fromisoformat(partition) > since
    ]


def union_datasets(get_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the rows of all three datasets, adding a leading `dataset` column."""
    return union_all(
        get_df(dataset).selectExpr(f"'{dataset.name}' AS dataset", "*")
        for dataset in DATASETS
    )
