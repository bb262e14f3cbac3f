SELECT kafka_partition, count(*) AS reading_count,
       CASE WHEN count(*) >= 200 THEN 'red' WHEN count(*) >= 100 THEN 'yellow' ELSE 'green' END AS colour
FROM range_readings
GROUP BY kafka_partition
