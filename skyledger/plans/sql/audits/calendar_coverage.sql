SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_value, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, strftime(d, '%b') AS month_name, day(d)::INT AS day, dayofweek(d)::INT AS day_of_week,
       strftime(d, '%a') AS day_name, week(d)::INT AS week_of_year, day_name = 'Sat' AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(d + INTERVAL 1 MONTH)] AS season, governorate_count
FROM (SELECT obs_time::DATE AS d, count(DISTINCT governorate) AS governorate_count FROM silver_keys GROUP BY ALL)
WHERE year(d) BETWEEN 1981 AND 2030
