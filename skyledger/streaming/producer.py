"""Publish weather API responses as messages on the topic.

A separate HTTP client polls the API. This module takes the responses it has saved, with the columns
`response_id`, `cycle_id`, `place_name`, `fetched_at`, `http_status` and `body`. `assignments` maps
each `place_name` to its `kafka_partition`.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from skyledger.functions.json_text import (
    JsonSchema,
    field_sql,
    is_complete_object,
    parse_object,
    variant_field_sql,
)
from skyledger.functions.times import (
    seconds_between,
    utc_date_sql,
    timestamp_ntz_from_epoch,
)
from skyledger.operators.ranking import number_distinct_rows
from skyledger.operators.reshape import repartition_small_scan, with_column_once
from skyledger.operators.upsert import insert_new
from skyledger.session import cached
from skyledger.sources.table import Table
from skyledger.sources.topics import Topic
from skyledger.streaming.messages import PAYLOAD_FIELDS, encode

log = logging.getLogger(__name__)

# Nested response objects whose fields are flattened into the payload as <object>_<field>.
NESTED_OBJECTS = ("coord", "main", "wind", "clouds", "sys")
# Maps each response outcome to the name of its count column.
OUTCOMES = {
    "published": "published",
    "timeout": "timeouts",
    "http_error": "http_errors",
    "bad_body": "bad_bodies",
    "unknown_place": "unknown_places",
}
_EMPTY_OBJECT_PATTERN = r"\A\s*+\{\s*+\}"


def failed_response_table(spark: SparkSession, path: str) -> Table:
    """Return the table for responses that cannot be published, partitioned by fetch date."""
    return Table(spark, path, utc_date_sql("fetched_at"), ("response_id",))


def publish(
    responses: DataFrame, assignments: DataFrame, topic: Topic, error_table: Table
) -> dict[str, int]:
    """Publish each valid response to its place's partition, keyed by place name.

    All other responses are written to `error_table` with their `outcome`. Returns the response count per
    outcome. Republishing a response is safe because consumers deduplicate by place and second.
    """
    classified_df = _with_outcome(responses, assignments, _build_response_layout())
    is_published = col("outcome") == "published"
    epoch_seconds = unix_seconds("fetched_at")
    message_json = encode(
        col("place_name"),
        epoch_seconds,
        col("kafka_partition"),
        _build_payload(epoch_seconds),
    )
    classified_df = classified_df.withColumn(
        "body", when(is_published, message_json).otherwise(col("body"))
    ).drop("answer")
    with cached(classified_df):
        counts = dict.fromkeys(OUTCOMES, 0) | dict(
            classified_df.groupBy("outcome").count().collect()
        )
        topic.publish(
            classified_df.filter(is_published).selectExpr(
                "response_id AS kafka_offset",
                "kafka_partition",
                "place_name AS msg_key",
                "body AS msg_value",
                "fetched_at AS appended_at",
            )
        )
        insert_new(error_table, classified_df.filter(~is_published), ["response_id"])
    log.info("Answers by outcome: %s", counts)
    return counts


def cycle_metrics(responses: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each polling cycle's response counts by outcome, start time and duration."""
    return (
        _with_outcome(responses, assignments, {"cod": "int"})
        .groupBy("cycle_id")
        .agg(
            count("*").alias("polled"),
            *(
                count_if(col("outcome") == outcome).alias(name)
                for outcome, name in OUTCOMES.items()
            ),
            F.min("fetched_at").alias("started_at"),
            seconds_between(F.min("fetched_at"), F.max("fetched_at")).alias(
                "duration_seconds"
            ),
        )
    )


def validate_places(places: DataFrame, assignments: DataFrame) -> DataFrame:
    """Classify each distinct place entry as 'incomplete', 'unassigned' or 'ready' for polling.

    A coordinate of exactly 0 is treated as missing.
    """
    is_complete = (col("place_name") != "") & (col("lat") != 0) & (col("lon") != 0)
    status = (
        when(~coalesce(is_complete, lit(False)), "incomplete")
        .when(col("kafka_partition").isNull(), "unassigned")
        .otherwise("ready")
    )
    entry_counts = places.groupBy("place_name", "lat", "lon").agg(
        count("*").alias("entries")
    )
    return entry_counts.join(assignments, "place_name", "left").withColumn(
        "place_status", status
    )


def members_by_partition(assignments: DataFrame) -> DataFrame:
    """Return one row per Kafka partition with its sorted `places`, its place count and the overall totals.

    A partition's names are collected into a single row, so use `places_by_partition` for large lists.
    """
    totals = assignments.agg(
        struct(
            count_distinct("kafka_partition").alias("total_partitions"),
            count("*").alias("total_places"),
        )
    )
    members = assignments.groupBy("kafka_partition").agg(
        sort_array(collect_list("place_name")).alias("places"),
        count("*").alias("place_count"),
    )
    return members.withColumn("totals", totals.scalar()).select(
        *members.columns, "totals.*"
    )


def places_by_partition(assignments: DataFrame) -> DataFrame:
    """Number places by name within each Kafka partition (`place_no`), adding its place count and overall totals."""
    counts = assignments.groupBy("kafka_partition").agg(count("*").alias("place_count"))
    totals = counts.agg(
        struct(
            count("*").alias("total_partitions"),
            F.sum("place_count").alias("total_places"),
        )
    )
    numbered_df = number_distinct_rows(
        assignments.select("kafka_partition", "place_name"),
        "place_no",
        ["kafka_partition"],
    )
    places = numbered_df.join(counts, "kafka_partition")
    return places.withColumn("totals", totals.scalar()).select(
        *places.columns, "totals.*"
    )


def _with_outcome(
    responses: DataFrame, assignments: DataFrame, schema: JsonSchema
) -> DataFrame:
    """Add the parsed body as `answer`, the `kafka_partition`, and the first matching `outcome` from `OUTCOMES`."""
    status = col("http_status")
    failure_reason = (
        when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(
            ~is_complete_object("body", "answer")
            | col("body").rlike(_EMPTY_OBJECT_PATTERN),
            "bad_body",
        )
    )
    parsed_body = parse_object(when(status < 400, col("body")), schema)
    # Parse before the join so that a skewed `place_name` does not concentrate the parsing cost in a few tasks.
    parsed_df = with_column_once(
        repartition_small_scan(responses, "response_id"), "answer", parsed_body
    ).withColumn("outcome", failure_reason)
    routing_outcome = when(col("kafka_partition").isNull(), "unknown_place").otherwise(
        "published"
    )
    return parsed_df.join(assignments, "place_name", "left").withColumn(
        "outcome", coalesce("outcome", routing_outcome)
    )


def _build_response_layout() -> JsonSchema:
    # Keep the `weather` array as a variant so that a malformed element does not affect other fields.
    schema = {"weather": "variant", **{name: {} for name in NESTED_OBJECTS}}
    for name, data_type in PAYLOAD_FIELDS.items():
        parent, _, field = name.partition("_")
        if parent in NESTED_OBJECTS:
            schema[parent][field] = data_type
        elif not field:
            schema[name] = data_type
    return schema


def _build_payload(epoch_seconds: Column) -> Column:
    def build_field(name: str, data_type: str) -> Column:
        parent, _, field = name.partition("_")
        if name == "recorded_at":
            return timestamp_ntz_from_epoch(epoch_seconds).cast("string")
        if parent == "weather":
            return expr(
                variant_field_sql(
                    field_sql("body", "answer", parent, "variant"),
                    f"$[0].{field}",
                    data_type,
                )
            )
        return expr(
            field_sql(
                "body", "answer", f"{parent}.{field}" if field else name, data_type
            )
        )

    return struct(
        *(
            build_field(name, data_type).alias(name)
            for name, data_type in PAYLOAD_FIELDS.items()
        )
    )
