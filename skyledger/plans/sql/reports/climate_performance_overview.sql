WITH w AS (
    SELECT governorate, year(obs_date)::INT AS obs_year, count(*) AS n, avg(t2m) AS avg_temperature,
           max(t2m_max) AS max_temperature, min(t2m_min) AS min_temperature, avg(rh2m) AS avg_humidity,
           sum(prectotcorr) AS total_precipitation
    FROM measured_weather GROUP BY ALL
), a AS (
    SELECT governorate, year(obs_time)::INT AS obs_year, count(*) AS n, avg(aqi) AS avg_aqi, avg(pm2_5) AS avg_pm2_5
    FROM measured_air GROUP BY ALL
), s AS (
    SELECT governorate, year(obs_time)::INT AS obs_year, count(*) AS n, avg(allsky_sfc_sw_dwn) AS avg_irradiance,
           max(allsky_sfc_uv_index) AS max_uv_index
    FROM measured_solar GROUP BY ALL
)
SELECT governorate, obs_year, coalesce(w.n, 0) AS weather_days, coalesce(a.n, 0) AS air_hours,
       coalesce(s.n, 0) AS solar_hours, avg_temperature, max_temperature, min_temperature, avg_humidity,
       total_precipitation, avg_aqi, avg_pm2_5, avg_irradiance, max_uv_index
FROM w FULL JOIN a USING (governorate, obs_year) FULL JOIN s USING (governorate, obs_year)
