SELECT (row_number() OVER (ORDER BY event_time DESC, reading_id DESC))::INT AS recency,
       reading_id, governorate, main_temp, weather_main, event_time
FROM weather_readings
QUALIFY recency <= 10
