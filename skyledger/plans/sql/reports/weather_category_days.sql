WITH days AS (
    SELECT governorate, year(obs_date)::INT AS obs_year, unnest(['temperature', 'humidity', 'precipitation']) AS aspect,
           unnest([temperature, humidity, precipitation]) AS category
    FROM categorised_weather
)
SELECT governorate, obs_year, aspect, category, count(*) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY governorate, obs_year, aspect) AS day_share
FROM days
GROUP BY governorate, obs_year, aspect, category
