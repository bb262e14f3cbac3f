SELECT md5(strftime(obs_date, '%Y-%m-%d') || '-' || governorate) AS weather_key, governorate_key,
       CASE WHEN year(obs_date) BETWEEN 1981 AND 2030 THEN strftime(obs_date, '%Y%m%d')::INT END AS date_key, obs_date,
       t2m AS temperature_2m_mean, t2mdew AS temperature_2m_dew_point, t2mwet AS temperature_2m_wet_bulb,
       ts AS earth_skin_temperature, t2m_range AS temperature_2m_range, t2m_max AS temperature_2m_maximum,
       t2m_min AS temperature_2m_minimum, qv2m AS specific_humidity_2m, rh2m AS relative_humidity_2m,
       prectotcorr AS precipitation_corrected, ps AS surface_pressure, ws10m AS wind_speed_10m_mean,
       ws10m_max AS wind_speed_10m_maximum, ws10m_min AS wind_speed_10m_minimum,
       temperature AS temperature_category, humidity AS humidity_category, precipitation AS precipitation_category,
       load_timestamp
FROM categorised_weather JOIN numbered_governorates USING (governorate)
