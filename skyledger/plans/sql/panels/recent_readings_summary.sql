SELECT governorate, event_time, main_temp AS temperature, main_humidity AS humidity, main_pressure AS pressure,
       wind_speed, weather_main AS weather_condition
FROM weather_readings
WHERE event_time > TIMESTAMPTZ '2025-11-15 11:30:00Z'
