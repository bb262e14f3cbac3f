-- A correct build can fail only one test: a fact dated outside the calendar has no date key.
SELECT 'fact_' || dataset AS table_name, 'date_key' AS column_name, 'not_null' AS rule_name,
       md5(CASE dataset WHEN 'weather' THEN strftime(obs_time, '%Y-%m-%d')
                ELSE strftime(obs_time, '%Y-%m-%d %H:%M:%S') END || '-' || governorate) AS row_key,
       NULL::VARCHAR AS failing_value, 1::BIGINT AS occurrences, governorate_key, obs_time
FROM silver_keys JOIN numbered_governorates USING (governorate)
WHERE year(obs_time) NOT BETWEEN 1981 AND 2030
