SELECT row_number() OVER (ORDER BY is_late, governorate) AS governorate_key, governorate AS governorate_name,
       region_name, is_late AS is_new, g.governorate_key AS rebuilt_key
FROM numbered_governorates g
