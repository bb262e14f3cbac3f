SELECT governorate, count(*) AS total_readings, avg(main_temp) AS avg_temp, min(main_temp_min) AS all_time_min,
       max(main_temp_max) AS all_time_max, stddev_samp(main_temp) AS temp_stddev,
       min(event_time) AS first_reading, max(event_time) AS last_reading,
       CASE WHEN avg_temp IS NOT NULL THEN rank() OVER (ORDER BY round(avg_temp::DECIMAL(30, 9), 6) DESC)
       END AS warmth_rank
FROM weather_readings
GROUP BY governorate
