"""JDBC access to a relational database table, for dashboards that cannot read Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A table accessed through a JDBC URL. The database's JDBC driver must be on the classpath.

    `properties` (user, password, etc.) are passed to Spark's JDBC source unchanged. At most
    `connections` tasks read or write concurrently.
    """

    spark: SparkSession
    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, partition_col: str) -> DataFrame:
        """Read the table in parallel, partitioned by an integer column. Spark pushes filters down to the database."""
        predicates = [
            f"ABS(MOD({partition_col}, {self.connections})) = {index}"
            for index in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=dict(self.properties)
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows, creating the table if it is missing."""
        properties = {"numPartitions": str(self.connections), **self.properties}
        df.write.jdbc(self.url, self.name, "append", properties)
