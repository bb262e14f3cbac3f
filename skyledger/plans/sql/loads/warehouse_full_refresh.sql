SELECT 'bronze_' || dataset AS table_name, count(load_timestamp) AS row_count, max(obs_time) AS latest_time
FROM dataset_names LEFT JOIN keyed_rows USING (dataset) GROUP BY dataset
UNION ALL
SELECT unnest(['silver_' || dataset, 'fact_' || dataset]), count(obs_time), max(obs_time)
FROM dataset_names LEFT JOIN silver_keys USING (dataset) GROUP BY dataset
UNION ALL
SELECT 'dim_date', DATE '2031-01-01' - DATE '1981-01-01', TIMESTAMP '2030-12-31'
UNION ALL
SELECT 'dim_governorate', count(*), NULL FROM numbered_governorates
