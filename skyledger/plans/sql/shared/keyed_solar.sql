-- Every bronze solar row with its governorate and its hour, which is null if the four fields name none.
SELECT b.*, CASE WHEN a.raw_name IS NULL THEN upper(trim(b.city, ' ')) ELSE a.governorate END AS governorate,
       CASE WHEN yr BETWEEN 1 AND 9999 AND hr BETWEEN 0 AND 23
            THEN try_cast(printf('%04d-%02d-%02d', yr, mo, dy) AS DATE) + to_hours(hr) END AS obs_time
FROM bronze_solar b
LEFT JOIN city_aliases a ON a.dataset = 'solar' AND a.raw_name = upper(trim(b.city, ' '))
