-- The winning solar rows with fill values as null.
SELECT governorate, obs_time, nullif(COLUMNS('^(.*_sfc_.*)$'), -999) AS '\1'
FROM current_solar
