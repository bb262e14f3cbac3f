SELECT coalesce(region_name, 'Other') AS region_name, obs_year, count(DISTINCT governorate) AS governorate_count,
       count(*) AS day_count, avg(t2m) AS avg_temperature, avg(rh2m) AS avg_humidity,
       avg(prectotcorr) AS avg_precipitation, avg(ws10m) AS avg_wind_speed, any_value(country) AS country_temperature
FROM (SELECT *, year(obs_date)::INT AS obs_year, avg(t2m) OVER (PARTITION BY obs_year) AS country FROM measured_weather)
LEFT JOIN governorate_regions USING (governorate)
GROUP BY ALL
