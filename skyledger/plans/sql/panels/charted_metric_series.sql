SELECT reading_id, governorate, recorded_at, unnest(['temperature', 'humidity', 'pressure', 'wind_speed']) AS metric,
       unnest([main_temp, main_humidity, main_pressure, wind_speed]) AS metric_value
FROM range_readings
