SELECT kafka_partition, count(*) AS total_records, count(DISTINCT governorate) AS governorate_count,
       min(event_time) AS first_reading, max(event_time) AS last_reading, avg(main_temp) AS avg_temperature
FROM weather_readings
GROUP BY ALL
