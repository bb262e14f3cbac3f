WITH stored AS (
    SELECT * FROM judged_answers WHERE outcome = 'published'
    QUALIFY row_number() OVER (PARTITION BY place_name, epoch_seconds ORDER BY response_id) = 1
)
SELECT place_name AS governorate, kafka_partition, count(*) OVER (PARTITION BY place_name) AS reading_count,
       to_timestamp(epoch_seconds) AS event_time,
       round(try_cast((doc -> '$.main.temp')::VARCHAR AS DECIMAL(30, 10)), 2)::DOUBLE AS main_temp,
       CASE WHEN json_type(doc, '$.main.humidity') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.main.humidity' AS INT) END AS main_humidity,
       round(try_cast((doc -> '$.wind.speed')::VARCHAR AS DECIMAL(30, 10)), 2)::DOUBLE AS wind_speed,
       CASE WHEN json_type(doc, '$.weather[0].main') = 'VARCHAR' THEN doc ->> '$.weather[0].main' END AS weather_main
FROM stored
QUALIFY row_number() OVER (PARTITION BY place_name ORDER BY epoch_seconds DESC) = 1
