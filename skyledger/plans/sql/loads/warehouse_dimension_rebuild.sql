SELECT dataset, governorate, old_key, governorate_key AS new_key,
       count(*) FILTER (old_key = governorate_key) AS facts_kept,
       count(*) FILTER (old_key != governorate_key) AS facts_rekeyed,
       count(*) FILTER (is_late) AS facts_added, count(*) AS facts_after
FROM silver_keys JOIN (
    SELECT *, CASE WHEN NOT is_late THEN row_number() OVER (PARTITION BY is_late ORDER BY governorate) END AS old_key
    FROM numbered_governorates
) USING (governorate)
GROUP BY dataset, governorate, old_key, governorate_key
