SELECT governorate, hour_start AS bucket,
       (row_number() OVER (PARTITION BY governorate ORDER BY hour_start DESC))::INT AS recency,
       count(*) AS reading_count, avg(main_temp) AS avg_temperature, avg(main_humidity) AS avg_humidity,
       avg(wind_speed) AS avg_wind_speed
FROM bucketed_readings
GROUP BY governorate, hour_start
QUALIFY recency <= 24
