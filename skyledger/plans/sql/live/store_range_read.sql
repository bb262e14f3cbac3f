SELECT row_number() OVER (ORDER BY event_time, governorate, reading_id) AS series_position,
       reading_id, event_time, governorate, main_temp, main_humidity, main_pressure, wind_speed, weather_main
FROM weather_readings
WHERE event_time BETWEEN TIMESTAMPTZ '2025-10-01 06:00:00Z' AND TIMESTAMPTZ '2025-11-01 06:00:00Z'
ORDER BY series_position
