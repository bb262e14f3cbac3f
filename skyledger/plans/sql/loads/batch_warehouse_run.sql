WITH lines AS (
    SELECT l.dataset, reason, CASE WHEN raw_name IS NULL THEN name ELSE governorate END AS governorate,
           CASE WHEN l.dataset != 'solar' THEN try_cast(f[2] AS TIMESTAMP)
                ELSE try_strptime(f[1] || '-' || f[2] || '-' || f[3] || ' ' || f[4], '%Y-%m-%d %H') END AS obs_time
    FROM (SELECT *, upper(trim(f[CASE dataset WHEN 'solar' THEN 14 ELSE 1 END], ' ')) AS name FROM judged_lines) l
    LEFT JOIN city_aliases a ON a.dataset = l.dataset AND raw_name = name
), flagged AS (
    SELECT *, reason IS NULL AS good, good AND governorate IS NOT NULL AND obs_time IS NOT NULL AS valid FROM lines
), counts AS (
    SELECT dataset, count(*) FILTER (good) AS loaded, count(reason) AS bad,
           count(*) FILTER (good AND NOT valid) AS dropped,
           count(DISTINCT (governorate, obs_time)) FILTER (valid) AS keys,
           count(*) FILTER (valid AND year(obs_time) NOT BETWEEN 1981 AND 2030) AS undated
    FROM dataset_names LEFT JOIN flagged USING (dataset)
    GROUP BY dataset
)
SELECT 'bronze_' || dataset AS table_name, loaded AS row_count, bad AS rejected_rows, 0::BIGINT AS failed_tests
FROM counts
UNION ALL SELECT 'silver_' || dataset, keys, dropped, 0 FROM counts
UNION ALL SELECT 'fact_' || dataset, keys, 0, least(undated, 1) FROM counts
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '1981-01-01', 0, 0
UNION ALL SELECT 'dim_governorate', count(DISTINCT governorate), 0, 0 FROM flagged WHERE valid
