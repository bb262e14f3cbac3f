SELECT dataset, governorate, obs_time, count(*) AS row_count, count(DISTINCT load_timestamp) AS load_count,
       count(DISTINCT city) AS spelling_count, count(DISTINCT measures) AS version_count
FROM keyed_rows
WHERE governorate IS NOT NULL AND obs_time IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
