WITH newest AS (SELECT * FROM range_readings ORDER BY recorded_at DESC, reading_id DESC LIMIT 1)
SELECT metric, metric_value,
       CASE WHEN metric_value IS NOT NULL THEN colours[1 + len([s FOR s IN steps IF metric_value >= s])] END AS colour,
       governorate, recorded_at
FROM newest, LATERAL (VALUES
    ('main_temp', main_temp, [15, 25, 35], ['blue', 'green', 'orange', 'red']),
    ('main_humidity', main_humidity, [30, 50, 80], ['red', 'orange', 'green', 'blue']),
    ('wind_speed', wind_speed, [5, 10, 15], ['green', 'yellow', 'orange', 'red']),
    ('main_pressure', main_pressure, [1010, 1020], ['blue', 'green', 'yellow']),
    ('visibility', visibility, [1000, 5000, 8000], ['red', 'orange', 'yellow', 'green']),
    ('clouds_all', clouds_all, [25, 50, 75], ['green', 'yellow', 'orange', 'blue']),
    ('wind_deg', wind_deg, [90, 180, 270], ['blue', 'green', 'yellow', 'orange'])
) AS tiles(metric, metric_value, steps, colours)
