WITH winners AS (SELECT dataset, last_load AS load_timestamp, count(*) AS won FROM silver_keys GROUP BY ALL)
SELECT dataset, load_timestamp, count(*) AS rows_loaded,
       count(*) FILTER (governorate IS NULL) AS rejected_place,
       count(*) FILTER (governorate IS NOT NULL AND obs_time IS NULL) AS rejected_time,
       rows_loaded - rejected_place - rejected_time - coalesce(won, 0) AS superseded_rows,
       coalesce(won, 0) AS current_rows
FROM keyed_rows LEFT JOIN winners USING (dataset, load_timestamp)
GROUP BY dataset, load_timestamp, won
