SELECT governorate, reading_id, coord_lat AS latitude, coord_lon AS longitude, main_temp AS temperature,
       weather_main, weather_description,
       CASE WHEN main_temp >= 35 THEN 'red' WHEN main_temp >= 25 THEN 'orange' WHEN main_temp >= 15 THEN 'green'
            WHEN main_temp < 15 THEN 'blue' END AS colour
FROM range_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY governorate)
