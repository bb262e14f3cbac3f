SELECT governorate, count(reading_id) AS rows_before, count(*) FILTER (reading_id IS NULL) AS rows_added,
       count(reading_id) FILTER (appended_at IS NOT NULL) AS conflicts, max(event_time) AS last_event_time,
       avg(CASE WHEN reading_id IS NULL THEN sent.main_temp ELSE stored.main_temp END) AS avg_temp
FROM weather_readings stored
FULL JOIN counted_readings sent USING (governorate, event_time)
GROUP BY governorate
