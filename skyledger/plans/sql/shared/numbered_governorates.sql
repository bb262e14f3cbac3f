-- The governorates of all silver tables with their keys and regions; `is_late` ones came in July 2025 or after.
SELECT row_number() OVER (ORDER BY governorate) AS governorate_key, governorate,
       coalesce(region_name, 'Other') AS region_name, is_late
FROM (SELECT governorate, min(first_load) >= TIMESTAMP '2025-07-01' AS is_late FROM silver_keys GROUP BY ALL)
LEFT JOIN governorate_regions USING (governorate)
