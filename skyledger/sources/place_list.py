"""The list of places to poll, stored as JSON arrays of objects with `name`, `lat` and `lon`."""

from pyspark.sql import DataFrame, SparkSession


def read_place_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `place_name`, `lat` and `lon` from a JSON array file or a folder of such files.

    A JSON array is not splittable across tasks, so a long list should be spread over several files.
    """
    places = spark.read.schema("name string, lat double, lon double").json(
        path, multiLine=True
    )
    return places.withColumnRenamed("name", "place_name")
