-- The winning bronze air row of every key.
SELECT * FROM keyed_air
WHERE governorate IS NOT NULL AND obs_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY governorate, obs_time
    ORDER BY load_timestamp DESC, aqi DESC, co DESC, no1 DESC, no2 DESC, o3 DESC, so2 DESC, pm2_5 DESC, pm10 DESC,
             nh3 DESC
) = 1
