SELECT governorate, obs_date,
       t2m AS temperature_2m_mean, t2mdew AS temperature_2m_dew_point, t2mwet AS temperature_2m_wet_bulb,
       ts AS earth_skin_temperature, t2m_range AS temperature_2m_range, t2m_max AS temperature_2m_maximum,
       t2m_min AS temperature_2m_minimum, qv2m AS specific_humidity_2m, rh2m AS relative_humidity_2m,
       prectotcorr AS precipitation_corrected, ps AS surface_pressure, ws10m AS wind_speed_10m_mean,
       ws10m_max AS wind_speed_10m_maximum, ws10m_min AS wind_speed_10m_minimum,
       load_timestamp
FROM current_weather
