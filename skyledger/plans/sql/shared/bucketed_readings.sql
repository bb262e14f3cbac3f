-- The stored readings with the start of their UTC hour and day.
SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
       time_bucket(INTERVAL 24 HOUR, event_time) AS day_start,
       (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM weather_readings
