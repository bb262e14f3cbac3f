-- A correct build can fail only one test: a fact dated outside the calendar has no date key.
WITH facts AS (
    SELECT 'fact_' || dataset AS table_name, file_word || '_key' AS row_key,
           CASE dataset WHEN 'weather' THEN 'obs_date' ELSE 'obs_time' END AS time_column,
           count(*) FILTER (year(obs_time) NOT BETWEEN 1981 AND 2030) AS undated
    FROM dataset_names LEFT JOIN silver_keys USING (dataset)
    GROUP BY ALL
), tested AS (
    SELECT 'dim_governorate' AS table_name, unnest(['governorate_key', 'governorate_name']) AS column_name,
           ['unique', 'not_null'] AS rules
    UNION ALL SELECT 'dim_governorate', 'region_name', ['not_null']
    UNION ALL SELECT 'dim_date', unnest(['date_key', 'date_value']), ['unique', 'not_null']
    UNION ALL SELECT 'dim_date', unnest(['year', 'season']), ['not_null']
    UNION ALL SELECT table_name, row_key, ['unique', 'not_null'] FROM facts
    UNION ALL SELECT table_name, time_column, ['not_null'] FROM facts
    UNION ALL SELECT table_name, unnest(['governorate_key', 'date_key']), ['not_null', 'relationships'] FROM facts
)
SELECT table_name, column_name, rule_name,
       CASE WHEN column_name = 'date_key' AND rule_name = 'not_null' THEN coalesce(undated, 0) ELSE 0 END AS failures,
       failures = 0 AS passed
FROM (SELECT table_name, column_name, unnest(rules) AS rule_name FROM tested)
LEFT JOIN facts USING (table_name)
