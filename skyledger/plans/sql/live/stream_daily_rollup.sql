SELECT day_start AS bucket, governorate, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed, avg(main_pressure) AS avg_pressure,
       max(clouds_all) AS max_cloudiness
FROM bucketed_readings
WHERE processed_at <= day_start + INTERVAL 72 HOUR
GROUP BY ALL
