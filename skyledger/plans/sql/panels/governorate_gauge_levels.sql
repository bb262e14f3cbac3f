SELECT governorate, event_time, main_temp, main_humidity, main_pressure, wind_speed,
       CASE WHEN main_temp >= 40 THEN 'red' WHEN main_temp >= 35 THEN 'orange' WHEN main_temp >= 25 THEN 'yellow'
            WHEN main_temp >= 15 THEN 'green' WHEN main_temp < 15 THEN 'blue' END AS temperature_colour,
       CASE WHEN main_humidity >= 70 THEN 'green' WHEN main_humidity >= 50 THEN 'yellow'
            WHEN main_humidity >= 30 THEN 'orange' WHEN main_humidity < 30 THEN 'red' END AS humidity_colour,
       CASE WHEN main_pressure >= 1020 THEN 'red' WHEN main_pressure >= 1000 THEN 'yellow'
            WHEN main_pressure < 1000 THEN 'green' END AS pressure_colour,
       CASE WHEN wind_speed >= 15 THEN 'red' WHEN wind_speed >= 10 THEN 'orange' WHEN wind_speed >= 5 THEN 'yellow'
            WHEN wind_speed < 5 THEN 'green' END AS wind_colour
FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY governorate ORDER BY event_time DESC) = 1
