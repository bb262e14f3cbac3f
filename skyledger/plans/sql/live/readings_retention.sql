SELECT event_date, count(*) AS rows_before, count(*) FILTER (event_date >= DATE '2025-08-17') AS rows_after,
       event_date < DATE '2025-08-17' AS dropped
FROM bucketed_readings
GROUP BY event_date
