-- The winning air rows with fill values as null.
SELECT governorate, obs_time, nullif(COLUMNS('^(aqi|co|no1|no2|o3|so2|pm2_5|pm10|nh3)$'), -999) AS '\1'
FROM current_air
