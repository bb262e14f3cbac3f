SELECT reading_id, governorate, recorded_at, main_temp AS temperature,
       CASE WHEN main_temp >= 35 THEN 'red' WHEN main_temp >= 25 THEN 'orange'
            WHEN main_temp < 25 THEN 'blue' END AS colour
FROM range_readings
