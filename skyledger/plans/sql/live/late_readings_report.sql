SELECT event_date, kafka_partition, count(*) AS readings,
       count(*) FILTER (processed_at > hour_start + INTERVAL 3 HOUR) AS missed_hourly,
       count(*) FILTER (processed_at > day_start + INTERVAL 72 HOUR) AS missed_daily,
       max(epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM bucketed_readings
GROUP BY ALL
