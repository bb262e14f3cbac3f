WITH months AS (
    SELECT governorate, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month, count(*) AS day_count,
           avg(t2m) AS avg_temperature, sum(prectotcorr) AS total_precipitation
    FROM measured_weather GROUP BY ALL
)
SELECT m.*, p.avg_temperature AS previous_temperature, p.total_precipitation AS previous_precipitation,
       round(m.avg_temperature - p.avg_temperature, 6) AS temperature_change,
       round(m.total_precipitation - p.total_precipitation, 6) AS precipitation_change
FROM months m
LEFT JOIN months p ON p.governorate = m.governorate AND p.obs_month = m.obs_month AND p.obs_year = m.obs_year - 1
