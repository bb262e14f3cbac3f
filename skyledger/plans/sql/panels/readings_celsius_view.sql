WITH converted AS (
    SELECT *, [main_temp, main_feels_like, main_temp_min, main_temp_max] AS stored,
           [CASE WHEN t > 150 THEN round(t - 273.15, 2) ELSE t END FOR t IN stored] AS celsius
    FROM weather_readings
)
SELECT reading_id, governorate, event_time, celsius[1] AS temp_c, celsius[2] AS feels_like_c,
       celsius[3] AS temp_min_c, celsius[4] AS temp_max_c, (list_max(stored) > 150) IS TRUE AS was_kelvin
FROM converted
