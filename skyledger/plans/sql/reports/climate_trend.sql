WITH days AS (
    SELECT *, t2m - avg(t2m) OVER (PARTITION BY governorate, month(obs_date)) AS anomaly
    FROM measured_weather
    WHERE t2m IS NOT NULL AND year(obs_date) BETWEEN 1981 AND 2030
)
SELECT governorate, count(*) AS day_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
       avg(t2m) AS mean_temperature,
       CASE WHEN last_date - first_date >= 730
            THEN regr_slope(anomaly, obs_date - DATE '1970-01-01') * 3652.5 END AS trend_per_decade
FROM days
GROUP BY governorate
