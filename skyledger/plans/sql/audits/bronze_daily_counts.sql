SELECT obs_time::DATE AS obs_date, count(*) AS row_count
FROM bronze_air
WHERE year(obs_time) = 2025
GROUP BY ALL
ORDER BY obs_date DESC
LIMIT 10
