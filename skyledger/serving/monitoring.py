"""Hourly health and data quality checks for the streaming pipeline. Failed checks are reported but never stop a job."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    unix_seconds,
)

from skyledger.functions.statistics import pooled_mean
from skyledger.functions.times import HOUR, bucket_end
from skyledger.operators.reshape import union_all
from skyledger.sources.workspace import materialize

log = logging.getLogger(__name__)

# Topic health criteria: the expected partition count and the maximum gap between polling cycles.
EXPECTED_PARTITIONS = 3
POLL_INTERVAL = timedelta(seconds=300)

# The quality check's lookback window, and the SQL condition that flags each issue.
QUALITY_WINDOW_HOURS = 6
ISSUE_CONDITIONS = {
    "low_coverage": "governorate_count < 20",
    "low_volume": "total_records < 100",
    "suspicious_temperature": "avg_temp NOT BETWEEN -10 AND 60",
}


def check_health(messages: DataFrame, readings: DataFrame, now: datetime) -> DataFrame:
    """Return a single-row report on the topic's partition count, producer activity and recent stored readings."""
    is_recent = (col("appended_at") > now - POLL_INTERVAL) & (col("appended_at") <= now)
    partition_counts = messages.groupBy("kafka_partition").agg(
        count_if(is_recent).alias("sent")
    )
    recent_readings = readings.filter(col("event_time") > now - HOUR).select(
        "event_time"
    )
    return union_all([partition_counts, recent_readings]).selectExpr(
        "count(kafka_partition) AS partition_count",
        f"count(kafka_partition) = {EXPECTED_PARTITIONS} AS partitions_ok",
        "coalesce(sum(sent), 0) AS recent_messages",
        "coalesce(sum(sent), 0) > 0 AS producer_ok",
        "count(event_time) AS recent_rows",
        "max(event_time) AS latest_event_time",
    )


def check_quality(readings: DataFrame, now: datetime) -> DataFrame:
    """Return one row of metrics and `ISSUE_CONDITIONS` flags for the lookback window, logging a warning per issue."""
    metrics_df = readings.filter(
        col("event_time") > now - QUALITY_WINDOW_HOURS * HOUR
    ).agg(
        count_distinct("governorate").alias("governorate_count"),
        count("*").alias("total_records"),
        avg("main_temp").alias("avg_temp"),
        F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"),
    )
    report = materialize(_with_issue_flags(metrics_df))
    row = report.first()
    for issue, condition in ISSUE_CONDITIONS.items():
        if row[issue]:
            log.warning(
                "Quality issue %s (%s): %s",
                issue,
                condition,
                {name: row[name] for name in metrics_df.columns},
            )
    return report


def quality_history(readings: DataFrame) -> DataFrame:
    """Compute the quality check retroactively at every full hour with readings in its lookback window.

    Each reading falls in six windows, but only hourly aggregates are exploded across them. To keep the
    distinct count exact, each governorate is counted only in its last reporting hour within a window.
    """
    hour_end = unix_seconds(bucket_end("event_time", HOUR))
    governorate_stats = readings.groupBy(hour_end.alias("hour_end"), "governorate").agg(
        count("*").alias("records"),
        F.sum("main_temp").alias("temp_sum"),
        count("main_temp").alias("temp_count"),
        F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"),
    )
    next_hour_end = lead("hour_end").over(
        Window.partitionBy("governorate").orderBy("hour_end")
    )
    min_max_aggs = (
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )
    hourly_stats = (
        governorate_stats.withColumn(
            "last_for",
            least((next_hour_end - col("hour_end")) / 3600, lit(QUALITY_WINDOW_HOURS)),
        )
        .groupBy("hour_end", "last_for")
        .agg(
            count("*").alias("governorates"),
            *(
                F.sum(name).alias(name)
                for name in ("records", "temp_sum", "temp_count")
            ),
            *min_max_aggs,
        )
    )
    metrics_df = (
        hourly_stats.withColumn(
            "hours_later", explode(lit(list(range(QUALITY_WINDOW_HOURS))))
        )
        .groupBy(expr("timestamp_seconds(hour_end + hours_later * 3600) AS check_time"))
        .agg(
            expr(
                "sum(governorates) FILTER (WHERE hours_later < last_for) AS governorate_count"
            ),
            F.sum("records").alias("total_records"),
            pooled_mean("temp_sum", "temp_count").alias("avg_temp"),
            *min_max_aggs,
        )
    )
    return _with_issue_flags(metrics_df)


def _with_issue_flags(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.selectExpr(
        "*",
        *(
            f"coalesce({condition}, false) AS {issue}"
            for issue, condition in ISSUE_CONDITIONS.items()
        ),
    )
