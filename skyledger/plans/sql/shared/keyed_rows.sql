-- The rows of all three bronze tables in one shape.
SELECT 'air' AS dataset, city, governorate, obs_time, load_timestamp,
       [aqi, co, no1, no2, o3, so2, pm2_5, pm10, nh3] AS measures
FROM keyed_air
UNION ALL
SELECT 'solar', city, governorate, obs_time, load_timestamp,
       [allsky_sfc_sw_dwn, clrsky_sfc_sw_dwn, allsky_sfc_sw_dni, allsky_sfc_sw_diff, allsky_sfc_par_tot,
        clrsky_sfc_par_tot, allsky_sfc_uva, allsky_sfc_uvb, allsky_sfc_uv_index]
FROM keyed_solar
UNION ALL
SELECT 'weather', city, governorate, obs_date::TIMESTAMP, load_timestamp,
       [t2m, t2mdew, t2mwet, ts, t2m_range, t2m_max, t2m_min, qv2m, rh2m, prectotcorr, ps, ws10m, ws10m_max, ws10m_min]
FROM keyed_weather
