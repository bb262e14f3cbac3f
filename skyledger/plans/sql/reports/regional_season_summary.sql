SELECT coalesce(region_name, 'Other') AS region_name,
       ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(obs_date + INTERVAL 1 MONTH)] AS season,
       temperature AS temperature_category, count(*) AS day_count,
       count(*) FILTER (dayname(obs_date) = 'Saturday') AS weekend_days, avg(nullif(t2m, -999)) AS avg_temperature
FROM categorised_weather LEFT JOIN governorate_regions USING (governorate)
WHERE year(obs_date) BETWEEN 1981 AND 2030
GROUP BY ALL
