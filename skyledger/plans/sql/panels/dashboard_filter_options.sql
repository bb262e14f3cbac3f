SELECT 'governorate' AS filter_name, governorate AS option_value, row_number() OVER (ORDER BY governorate) AS option_no
FROM weather_readings
GROUP BY governorate
UNION ALL
SELECT 'kafka_partition', kafka_partition::VARCHAR, row_number() OVER (ORDER BY kafka_partition)
FROM weather_readings
WHERE kafka_partition IS NOT NULL AND regexp_full_match(governorate, '[A-M].*')
GROUP BY kafka_partition
