SELECT count(*) AS total_records, count(DISTINCT governorate) AS unique_governorates,
       min(event_time) AS first_record, max(event_time) AS last_record
FROM weather_readings
