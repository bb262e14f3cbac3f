SELECT 'bronze_' || dataset AS table_name, count(load_timestamp) AS row_count, max(obs_time) AS latest_time
FROM dataset_names LEFT JOIN keyed_rows USING (dataset)
GROUP BY dataset
