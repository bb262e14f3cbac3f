SELECT governorate, count(*) AS paired_days, nullif(corr(dust, t2m), 'NaN') AS temperature_corr,
       nullif(corr(dust, rh2m), 'NaN') AS humidity_corr, nullif(corr(dust, ws10m), 'NaN') AS wind_corr
FROM (SELECT governorate, obs_time::DATE AS obs_date, avg(pm2_5) AS dust FROM measured_air GROUP BY ALL)
JOIN measured_weather USING (governorate, obs_date)
WHERE dust + t2m + rh2m + ws10m IS NOT NULL
GROUP BY governorate
HAVING paired_days >= 3
