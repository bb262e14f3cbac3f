WITH live AS (
    SELECT governorate, event_date, count(*) AS reading_count, avg(main_temp) AS live_temperature
    FROM bucketed_readings GROUP BY ALL
), normals AS (
    SELECT governorate AS name, month(obs_date) AS month_no, count(t2m) AS n, avg(t2m) AS normal
    FROM measured_weather GROUP BY ALL
)
SELECT live.*, coalesce(n, 0) AS history_days, normal AS normal_temperature, live_temperature - normal AS anomaly
FROM live
LEFT JOIN city_aliases a ON dataset = 'weather' AND raw_name = upper(trim(live.governorate, ' '))
LEFT JOIN normals ON month_no = month(event_date)
    AND name = CASE WHEN raw_name IS NULL THEN upper(trim(live.governorate, ' ')) ELSE a.governorate END
