SELECT governorate, arg_max(main_temp, event_time) AS temperature,
       arg_max(main_humidity, event_time)::DOUBLE AS humidity,
       arg_max(main_pressure, event_time)::DOUBLE AS pressure, arg_max(wind_speed, event_time) AS wind_speed
FROM weather_readings r
WHERE event_time > TIMESTAMPTZ '2025-11-15 11:00:00Z' AND event_time <= TIMESTAMPTZ '2025-11-15 12:00:00Z'
GROUP BY governorate
HAVING count(main_temp) + count(main_humidity) + count(main_pressure) + count(r.wind_speed) > 0
