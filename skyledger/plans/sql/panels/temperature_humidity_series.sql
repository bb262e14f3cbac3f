SELECT reading_id, governorate, recorded_at, unnest(['Temperature', 'Humidity']) AS metric,
       unnest([main_temp, main_humidity]) AS metric_value
FROM range_readings
WHERE regexp_full_match(governorate, '[A-M].*')
