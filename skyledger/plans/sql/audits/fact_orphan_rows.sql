WITH orphans AS (
    SELECT dataset, governorate, obs_time, 'governorate' AS missing_dimension
    FROM silver_keys JOIN numbered_governorates USING (governorate) WHERE is_late
    UNION ALL
    SELECT dataset, governorate, obs_time, 'date' FROM silver_keys WHERE year(obs_time) NOT BETWEEN 1981 AND 2030
)
SELECT dataset, governorate, missing_dimension, count(*) AS orphan_rows,
       min(obs_time)::DATE AS first_date, max(obs_time)::DATE AS last_date
FROM orphans
GROUP BY ALL
