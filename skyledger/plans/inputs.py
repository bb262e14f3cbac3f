"""Input tables for the plans, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.sources.csv_files import ArchivedFiles
from skyledger.sources.filesystem import require_path
from skyledger.sources.topics import MESSAGE_SCHEMA, FileTopic, stream_parquet
from skyledger.streaming.messages import PAYLOAD_COLUMNS
from skyledger.warehouse.datasets import DATASETS, Dataset
from skyledger.warehouse.job import Lookups
from skyledger.warehouse.silver import get_valid_rows

# By default, plans query the live store as of `NOW`, and plans that replay two warehouse runs
# assign the loads before `FIRST_RUN_CUTOFF` to the first run.
NOW = datetime(2025, 11, 15, 12, tzinfo=UTC)
FIRST_RUN_CUTOFF = datetime(2025, 7, 1)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_READING_KEYS = {
    "reading_id": "bigint",
    "governorate": "string",
    "kafka_partition": "int",
    "event_time": "timestamp",
}
_READING_TIMESTAMPS = {"recorded_at": "timestamp", "processed_at": "timestamp"}

SCHEMAS = {
    "landing_files": "file_id bigint, folder string, file_name string, modified_at timestamp",
    "landing_lines": "file_id bigint, line_no int, line_text string",
    **{
        f"bronze_{dataset.name}": _to_ddl(
            dataset.fields | {"load_timestamp": "timestamp_ntz"}
        )
        for dataset in DATASETS
    },
    "city_aliases": "dataset string, raw_name string, governorate string",
    "governorate_regions": "governorate string, region_name string",
    "place_list": "place_name string, lat double, lon double",
    "place_partitions": "place_name string, kafka_partition int",
    "provider_responses": (
        "response_id bigint, cycle_id bigint, place_name string, fetched_at timestamp, http_status int, body string"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "weather_readings": _to_ddl(_READING_KEYS | PAYLOAD_COLUMNS | _READING_TIMESTAMPS),
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a directory, using the fixed schemas in `SCHEMAS`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table. Raises `FileNotFoundError` if it is missing."""
        require_path(self.spark, self.path(name), f"table {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def topic(self) -> FileTopic:
        """Return the archived messages as a file-backed topic."""
        return FileTopic(self.spark, self.path("topic_messages"))

    def files(self, folder: str) -> ArchivedFiles:
        """Return the CSV files in the given landing folder, 'inbox' or 'lake'."""
        return ArchivedFiles(
            self.table("landing_files").filter(col("folder") == folder),
            self.table("landing_lines"),
        )

    def lookups(self) -> Lookups:
        """Read the city alias and region lookup tables."""
        return Lookups(self.table("city_aliases"), self.table("governorate_regions"))

    def bronze(
        self, dataset: Dataset, loaded_before: datetime | None = None
    ) -> DataFrame:
        """Read a bronze table, optionally keeping only the rows loaded before a cutoff."""
        df = self.table(f"bronze_{dataset.name}")
        return (
            df.filter(col("load_timestamp") < timestamp_ntz_literal(loaded_before))
            if loaded_before
            else df
        )

    def all_bronze(
        self, loaded_before: datetime | None = None
    ) -> dict[Dataset, DataFrame]:
        """Read the bronze tables of all three datasets."""
        return {dataset: self.bronze(dataset, loaded_before) for dataset in DATASETS}

    def keyed(
        self, dataset: Dataset, loaded_before: datetime | None = None
    ) -> DataFrame:
        """Return the bronze rows with a valid silver key. This yields the same keys as silver without a shuffle."""
        return get_valid_rows(
            self.bronze(dataset, loaded_before), self.table("city_aliases"), dataset
        )
