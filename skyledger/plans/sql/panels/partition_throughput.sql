SELECT date_trunc('minute', processed_at) AS bucket, kafka_partition, count(*) AS reading_count,
       (sum(count(*)) OVER (PARTITION BY kafka_partition))::BIGINT AS partition_total,
       avg(count(*)) OVER (PARTITION BY kafka_partition) AS partition_mean
FROM weather_readings
WHERE processed_at BETWEEN TIMESTAMPTZ '2025-11-15 06:00:00Z' AND TIMESTAMPTZ '2025-11-15 12:00:00Z'
  AND kafka_partition IN (0, 2)
GROUP BY bucket, kafka_partition
