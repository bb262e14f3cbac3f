WITH candidates AS (
    SELECT *, unnest(generate_series(hour_start, hour_start + INTERVAL 6 HOUR, INTERVAL 1 HOUR)) AS check_time
    FROM bucketed_readings
)
SELECT check_time, count(DISTINCT governorate) AS governorate_count, count(*) AS total_records,
       avg(main_temp) AS avg_temp, min(main_temp) AS min_temp, max(main_temp) AS max_temp,
       governorate_count < 20 AS low_coverage, total_records < 100 AS low_volume,
       (avg_temp < -10 OR avg_temp > 60) IS TRUE AS suspicious_temperature
FROM candidates
WHERE event_time > check_time - INTERVAL 6 HOUR AND event_time <= check_time
GROUP BY check_time
