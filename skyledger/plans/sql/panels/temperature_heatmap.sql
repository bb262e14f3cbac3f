SELECT governorate, hour(recorded_at AT TIME ZONE 'UTC')::INT AS hour_of_day, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature
FROM weather_readings
WHERE recorded_at IS NOT NULL AND main_temp IS NOT NULL
GROUP BY ALL
