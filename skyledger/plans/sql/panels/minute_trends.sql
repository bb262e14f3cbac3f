SELECT date_trunc('minute', event_time) AS bucket, avg(main_temp) AS temperature, avg(main_humidity) AS humidity
FROM weather_readings
GROUP BY ALL
