SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS bucket, governorate, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed, avg(main_pressure) AS avg_pressure,
       avg(visibility) AS avg_visibility
FROM counted_readings
WHERE appended_at <= bucket + INTERVAL 3 HOUR
GROUP BY ALL
