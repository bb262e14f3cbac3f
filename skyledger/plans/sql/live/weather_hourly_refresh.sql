SELECT hour_start AS bucket, governorate, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed, avg(main_pressure) AS avg_pressure,
       avg(visibility) AS avg_visibility
FROM bucketed_readings
WHERE processed_at <= CASE
    WHEN hour_start < TIMESTAMPTZ '2025-11-15 09:00:00Z' THEN TIMESTAMPTZ '2025-11-15 11:00:00Z'
    WHEN hour_start < TIMESTAMPTZ '2025-11-15 11:00:00Z' THEN TIMESTAMPTZ '2025-11-15 12:00:00Z'
END
GROUP BY ALL
