WITH topic AS (
    SELECT count(DISTINCT kafka_partition) AS partition_count, partition_count = 3 AS partitions_ok,
           count(*) FILTER (
               appended_at > TIMESTAMPTZ '2025-11-15 11:55:00Z' AND appended_at <= TIMESTAMPTZ '2025-11-15 12:00:00Z'
           ) AS recent_messages,
           recent_messages > 0 AS producer_ok
    FROM topic_messages
), store AS (
    SELECT count(*) AS recent_rows, max(event_time) AS latest_event_time
    FROM weather_readings
    WHERE event_time > TIMESTAMPTZ '2025-11-15 11:00:00Z'
)
SELECT * FROM topic POSITIONAL JOIN store
