WITH w AS (
    SELECT governorate, quarter(obs_date + INTERVAL 1 MONTH) AS season_no, count(*) AS n, avg(t2m) AS avg_temperature,
           avg(rh2m) AS avg_humidity, avg(prectotcorr) AS avg_precipitation
    FROM measured_weather GROUP BY ALL
), a AS (
    SELECT governorate, quarter(obs_time + INTERVAL 1 MONTH) AS season_no, count(*) AS n, avg(pm2_5) AS avg_pm2_5
    FROM measured_air GROUP BY ALL
), s AS (
    SELECT governorate, quarter(obs_time + INTERVAL 1 MONTH) AS season_no, count(*) AS n,
           avg(allsky_sfc_sw_dwn) AS avg_irradiance
    FROM measured_solar GROUP BY ALL
)
SELECT governorate, ['Winter', 'Spring', 'Summer', 'Autumn'][season_no] AS season, coalesce(w.n, 0) AS weather_days,
       coalesce(a.n, 0) AS air_hours, coalesce(s.n, 0) AS solar_hours, avg_temperature, avg_humidity,
       avg_precipitation, avg_pm2_5, avg_irradiance
FROM w FULL JOIN a USING (governorate, season_no) FULL JOIN s USING (governorate, season_no)
