SELECT governorate, event_time, wind_speed,
       CASE WHEN wind_speed >= 15 THEN 'red' WHEN wind_speed >= 10 THEN 'orange' WHEN wind_speed >= 5 THEN 'yellow'
            WHEN wind_speed < 5 THEN 'green' END AS colour
FROM weather_readings
WHERE event_time > TIMESTAMPTZ '2025-11-15 11:00:00Z'
