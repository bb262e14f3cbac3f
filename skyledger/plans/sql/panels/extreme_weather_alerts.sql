SELECT reading_id, governorate, main_temp AS temperature, wind_speed, weather_main, recorded_at
FROM range_readings
WHERE main_temp NOT BETWEEN 5 AND 40 OR wind_speed > 15 OR weather_main IN ('Rain', 'Thunderstorm', 'Snow')
QUALIFY row_number() OVER (ORDER BY recorded_at DESC, reading_id DESC) <= 50
