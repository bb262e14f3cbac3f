WITH keys AS (
    SELECT dataset, first_load < TIMESTAMP '2025-07-01' AS early, last_load >= TIMESTAMP '2025-07-01' AS later, is_late
    FROM silver_keys JOIN numbered_governorates USING (governorate)
)
SELECT dataset,
       count(*) FILTER (early) AS silver_before,
       count(*) FILTER (NOT early) AS silver_inserted,
       count(*) FILTER (early AND later) AS silver_updated,
       count(early) AS silver_after,
       count(*) FILTER (early) AS fact_before,
       count(*) FILTER (NOT early AND NOT is_late) AS fact_inserted,
       count(*) FILTER (early AND later) AS fact_updated,
       count(*) FILTER (is_late) AS fact_skipped,
       count(*) FILTER (NOT is_late) AS fact_after
FROM dataset_names LEFT JOIN keys USING (dataset)
GROUP BY dataset
