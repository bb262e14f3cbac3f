-- Every bronze air row with the governorate that its city stands for.
SELECT b.*, CASE WHEN a.raw_name IS NULL THEN upper(trim(b.city, ' ')) ELSE a.governorate END AS governorate
FROM bronze_air b
LEFT JOIN city_aliases a ON a.dataset = 'air' AND a.raw_name = upper(trim(b.city, ' '))
