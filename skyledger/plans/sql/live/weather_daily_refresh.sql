SELECT day_start AS bucket, governorate, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed, avg(main_pressure) AS avg_pressure,
       max(clouds_all) AS max_cloudiness
FROM bucketed_readings
WHERE processed_at <= CASE WHEN event_date < DATE '2025-11-12' THEN TIMESTAMPTZ '2025-11-14 00:00:00Z'
                           WHEN event_date < DATE '2025-11-14' THEN TIMESTAMPTZ '2025-11-15 00:00:00Z' END
GROUP BY ALL
