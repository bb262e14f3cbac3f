"""Reports that reconcile the store with its inputs. All metrics are computed from the persisted tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, lit

from skyledger.functions.times import DAY, bucket_start, seconds_between, utc_date
from skyledger.operators.ranking import number_distinct_rows
from skyledger.streaming.messages import decode, extract_readings
from skyledger.streaming.rollups import DAILY, GROUP_KEYS, HOURLY
from skyledger.streaming.store import KEY_COLUMNS


def reconcile_messages(
    messages: DataFrame, stored_readings: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count the stored, duplicate and dead-lettered messages per topic partition."""
    outcomes = (
        messages.selectExpr("kafka_partition", "kafka_offset", "'sent' AS fate")
        .union(
            stored_readings.selectExpr("topic_position.*", "'stored'").filter(
                "kafka_offset IS NOT NULL"
            )
        )
        .union(dead_letters.selectExpr("kafka_partition", "kafka_offset", "'dead'"))
    )
    sent_count, stored_count, dlq_count = (
        count_if(col("fate") == outcome) for outcome in ("sent", "stored", "dead")
    )
    return outcomes.groupBy("kafka_partition").agg(
        sent_count.alias("messages"),
        stored_count.alias("stored"),
        (sent_count - stored_count - dlq_count).alias("duplicates"),
        dlq_count.alias("dead_letters"),
        F.max("kafka_offset").alias("last_offset"),
    )


def catch_up_summary(messages: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Summarize imported rows, rows ingested from the topic, and key conflicts between the two, per governorate."""
    is_imported = col("topic_position").isNull()
    topic_keys = (
        extract_readings(decode(messages, fields=())).select(*KEY_COLUMNS).distinct()
    )
    conflicts = (
        stored_readings.filter(is_imported)
        .join(topic_keys, list(KEY_COLUMNS), "left_semi")
        .groupBy("governorate")
        .agg(count_distinct("event_time").alias("conflicts"))
    )
    totals = stored_readings.groupBy("governorate").agg(
        count_if(is_imported).alias("rows_before"),
        count_if(~is_imported).alias("rows_added"),
        F.max("event_time").alias("last_event_time"),
        avg("main_temp").alias("avg_temp"),
    )
    return totals.join(conflicts, "governorate", "left").selectExpr(
        "governorate",
        "rows_before",
        "rows_added",
        "coalesce(conflicts, 0) AS conflicts",
        "last_event_time",
        "avg_temp",
    )


def retention_summary(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count readings per UTC day before and after retention was applied, and flag the dropped days."""
    combined_df = before_df.selectExpr("event_time", "false AS remains").union(
        after_df.selectExpr("event_time", "true")
    )
    return (
        combined_df.groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            expr("count_if(NOT remains) AS rows_before"),
            expr("count_if(remains) AS rows_after"),
        )
        .withColumn("dropped", col("rows_after") == 0)
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Count the readings stored after their bucket's final refresh, per UTC day and Kafka partition."""
    return readings.groupBy(
        utc_date("event_time").alias("event_date"), "kafka_partition"
    ).agg(
        count("*").alias("readings"),
        count_if(~HOURLY.in_time("processed_at")).alias("missed_hourly"),
        count_if(~DAILY.in_time("processed_at")).alias("missed_daily"),
        F.max(seconds_between("event_time", "processed_at")).alias("max_delay_seconds"),
    )


def arrival_order(stored_readings: DataFrame) -> DataFrame:
    """Rank all readings by ID and flag the most recently stored reading of each governorate."""
    ranked_df = number_distinct_rows(
        stored_readings.select("reading_id", *KEY_COLUMNS, "arrived_at"), "id_rank"
    )
    latest_ids = (
        stored_readings.groupBy("governorate")
        .agg(F.max("reading_id").alias("reading_id"))
        .select("reading_id")
    )
    flagged_df = ranked_df.join(
        latest_ids.withColumn("last", lit(True)), "reading_id", "left"
    )
    return flagged_df.selectExpr(
        *KEY_COLUMNS,
        "arrived_at",
        "reading_id",
        "id_rank",
        "last IS NOT NULL AS is_last_stored"
    )


def reconcile_store_with_rollup(
    stored_readings: DataFrame, daily_rollup: DataFrame
) -> DataFrame:
    """Join the `stored_rows` count per day and governorate to the daily rollup, which also covers expired days."""
    counts = stored_readings.groupBy(
        bucket_start("event_time", DAY).alias("bucket"), "governorate"
    ).count()
    joined_df = counts.join(daily_rollup, list(GROUP_KEYS), "full")
    return joined_df.selectExpr(
        *GROUP_KEYS, "coalesce(count, 0) AS stored_rows", *DAILY.statistics
    )
