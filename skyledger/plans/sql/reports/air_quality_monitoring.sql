SELECT governorate, date_trunc('month', obs_time)::DATE AS month_start, count(*) AS hour_count,
       count(*) FILTER (aqi <= 1) AS good_hours,
       count(*) FILTER (aqi > 1 AND aqi <= 2) AS fair_hours,
       count(*) FILTER (aqi > 2 AND aqi <= 3) AS moderate_hours,
       count(*) FILTER (aqi > 3 AND aqi <= 4) AS poor_hours,
       count(*) FILTER (aqi > 4 AND aqi <= 5) AS very_poor_hours,
       count(*) FILTER (aqi > 5 OR aqi IS NULL) AS unknown_hours,
       avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, avg(no2) AS avg_no2, avg(o3) AS avg_o3, max(pm2_5) AS max_pm2_5,
       first(obs_time ORDER BY pm2_5 DESC, obs_time) FILTER (pm2_5 IS NOT NULL) AS peak_time
FROM measured_air
GROUP BY ALL
