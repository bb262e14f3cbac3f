SELECT k.dataset, city, count(*) AS row_count,
       CASE WHEN city IS NULL THEN 'missing' WHEN a.raw_name IS NULL THEN 'kept'
            WHEN a.governorate IS NULL THEN 'rejected' ELSE 'aliased' END AS outcome,
       k.governorate,
       CASE WHEN k.governorate IS NOT NULL THEN coalesce(r.region_name, 'Other') END AS region_name
FROM keyed_rows k
LEFT JOIN city_aliases a ON a.dataset = k.dataset AND a.raw_name = upper(trim(city, ' '))
LEFT JOIN governorate_regions r ON r.governorate = k.governorate
GROUP BY ALL
