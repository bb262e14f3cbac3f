-- One row per key of each silver table, with the first and the last load that brought it.
SELECT dataset, governorate, obs_time, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM keyed_rows
WHERE governorate IS NOT NULL AND obs_time IS NOT NULL
GROUP BY ALL
