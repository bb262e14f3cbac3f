SELECT reading_id, governorate, recorded_at, (epoch_us(processed_at) - epoch_us(recorded_at)) / 1e6 AS latency_seconds,
       CASE WHEN latency_seconds >= 10 THEN 'red' WHEN latency_seconds >= 5 THEN 'yellow' ELSE 'green' END AS colour
FROM range_readings
