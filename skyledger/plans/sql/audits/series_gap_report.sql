WITH steps AS (
    SELECT DISTINCT dataset, governorate, date_trunc('hour', obs_time) AS step,
           CASE dataset WHEN 'weather' THEN 24 ELSE 1 END AS step_hours
    FROM silver_keys
), linked AS (
    SELECT *, lag(step) OVER (PARTITION BY dataset, governorate ORDER BY step) AS previous FROM steps
)
SELECT dataset, governorate, previous + to_hours(step_hours) AS gap_start, step - to_hours(step_hours) AS gap_end,
       date_diff('hour', previous, step) // step_hours - 1 AS missing_steps
FROM linked
WHERE missing_steps > 0
