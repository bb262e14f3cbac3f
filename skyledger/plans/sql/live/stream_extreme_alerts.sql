SELECT governorate, event_time, main_temp, wind_speed, weather_main,
       list_where(
           ['heat', 'cold', 'wind', 'condition'],
           [(main_temp > 40) IS TRUE, (main_temp < 5) IS TRUE, (wind_speed > 15) IS TRUE,
            (weather_main IN ('Rain', 'Thunderstorm', 'Snow')) IS TRUE]
       ) AS reasons
FROM counted_readings
WHERE len(reasons) > 0
