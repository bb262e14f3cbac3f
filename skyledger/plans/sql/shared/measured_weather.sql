-- The winning weather rows with fill values as null.
SELECT governorate, obs_date, nullif(COLUMNS('^(t2m|t2m_max|t2m_min|rh2m|prectotcorr|ws10m)$'), -999) AS '\1'
FROM current_weather
