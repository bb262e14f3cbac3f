WITH years AS (
    SELECT governorate, year(obs_date)::INT AS obs_year, count(*) AS day_count, avg(t2m) AS avg_temperature,
           sum(prectotcorr) AS total_precipitation, avg(ws10m) AS avg_wind_speed
    FROM measured_weather GROUP BY ALL
)
SELECT *,
       CASE WHEN avg_temperature IS NOT NULL
            THEN rank() OVER (PARTITION BY obs_year ORDER BY round(avg_temperature::DECIMAL(30, 9), 6) DESC)
       END AS heat_rank,
       CASE WHEN total_precipitation IS NOT NULL
            THEN rank() OVER (PARTITION BY obs_year ORDER BY round(total_precipitation::DECIMAL(30, 9), 6) DESC)
       END AS rain_rank,
       CASE WHEN avg_wind_speed IS NOT NULL
            THEN rank() OVER (PARTITION BY obs_year ORDER BY round(avg_wind_speed::DECIMAL(30, 9), 6) DESC)
       END AS wind_rank
FROM years
