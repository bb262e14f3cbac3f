WITH points AS (
    SELECT governorate, recorded_at, reading_id,
           unnest(['main_temp', 'main_humidity', 'main_pressure', 'wind_speed']) AS metric,
           unnest([main_temp, main_humidity, main_pressure, wind_speed]) AS v
    FROM range_readings
)
SELECT governorate, metric, count(v) AS points,
       last(v ORDER BY recorded_at, reading_id) AS last_value,
       last(v ORDER BY recorded_at, reading_id) FILTER (v IS NOT NULL) AS last_not_null,
       avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value, sum(v) AS sum_value
FROM points
GROUP BY ALL
