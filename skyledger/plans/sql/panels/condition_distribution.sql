SELECT weather_main, count(*) AS reading_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM range_readings
GROUP BY weather_main
