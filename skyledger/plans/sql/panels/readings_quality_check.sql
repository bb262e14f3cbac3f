SELECT count(DISTINCT governorate) AS governorate_count, count(*) AS total_records,
       avg(main_temp) AS avg_temp, min(main_temp) AS min_temp, max(main_temp) AS max_temp,
       governorate_count < 20 AS low_coverage, total_records < 100 AS low_volume,
       (avg_temp < -10 OR avg_temp > 60) IS TRUE AS suspicious_temperature
FROM weather_readings
WHERE event_time > TIMESTAMPTZ '2025-11-15 06:00:00Z'
