-- A watermark starts at the beginning of 1970 and ends three hours behind the newest reading.
WITH credible AS (
    SELECT * FROM bucketed_readings WHERE floor(epoch(event_time)) - floor(epoch(processed_at)) <= 3600
)
SELECT hour_start AS bucket, governorate, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed, avg(main_pressure) AS avg_pressure,
       avg(visibility) AS avg_visibility
FROM credible
WHERE epoch(hour_start) >= 0 AND hour_start + INTERVAL 4 HOUR <= (SELECT max(event_time) FROM credible)
GROUP BY ALL
