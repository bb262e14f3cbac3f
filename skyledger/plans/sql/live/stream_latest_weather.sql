SELECT governorate, event_time, main_temp, main_feels_like, main_humidity, wind_speed, weather_main,
       weather_description, clouds_all, visibility, recorded_at
FROM counted_readings
QUALIFY row_number() OVER (PARTITION BY governorate ORDER BY event_time DESC) = 1
