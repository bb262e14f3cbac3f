-- Every valid message as a reading, with its number among the copies. Fields are looked up by their JSON type.
WITH entries AS (
    SELECT *, [
        {key: name, value: doc ->> ('/data/' || name), kind: json_type(doc, '/data/' || name)}
        FOR name IN json_keys(doc, '$.data')
    ] AS fields
    FROM judged_messages WHERE reason IS NULL
), by_type AS (
    SELECT *,
           map_from_entries([(e.key, e.value) FOR e IN fields IF e.kind = 'VARCHAR']) AS texts,
           map_from_entries([(e.key, try_cast(e.value AS INT)) FOR e IN fields IF e.kind LIKE '%BIGINT']) AS ints,
           map_from_entries([(e.key, try_cast(e.value AS BIGINT)) FOR e IN fields IF e.kind LIKE '%BIGINT']) AS longs,
           map_from_entries([(e.key, e.value) FOR e IN fields IF e.kind LIKE '%BIGINT' OR e.kind = 'DOUBLE']) AS numbers
    FROM entries
)
SELECT governorate,
       CASE WHEN json_type(doc, '$.partition') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.partition' AS INT) END AS kafka_partition,
       to_timestamp(seconds) AS event_time,
       numbers['coord_lon']::DOUBLE AS coord_lon, numbers['coord_lat']::DOUBLE AS coord_lat,
       ints['weather_id'] AS weather_id, texts['weather_main'] AS weather_main,
       texts['weather_description'] AS weather_description, texts['weather_icon'] AS weather_icon,
       texts['base'] AS base,
       round(numbers['main_temp']::DECIMAL(30, 10), 2)::DOUBLE AS main_temp,
       round(numbers['main_feels_like']::DECIMAL(30, 10), 2)::DOUBLE AS main_feels_like,
       round(numbers['main_temp_min']::DECIMAL(30, 10), 2)::DOUBLE AS main_temp_min,
       round(numbers['main_temp_max']::DECIMAL(30, 10), 2)::DOUBLE AS main_temp_max,
       ints['main_pressure'] AS main_pressure, ints['main_humidity'] AS main_humidity,
       ints['main_sea_level'] AS main_sea_level, ints['main_grnd_level'] AS main_grnd_level,
       ints['visibility'] AS visibility,
       round(numbers['wind_speed']::DECIMAL(30, 10), 2)::DOUBLE AS wind_speed,
       ints['wind_deg'] AS wind_deg, ints['clouds_all'] AS clouds_all, longs['dt'] AS dt,
       ints['sys_type'] AS sys_type, ints['sys_id'] AS sys_id, texts['sys_country'] AS sys_country,
       longs['sys_sunrise'] AS sys_sunrise, longs['sys_sunset'] AS sys_sunset, ints['timezone'] AS timezone,
       ints['id'] AS location_id, texts['name'] AS location_name, ints['cod'] AS cod,
       CASE WHEN length(texts['recorded_at']) = 19
            THEN try_strptime(texts['recorded_at'], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS recorded_at,
       appended_at, copy_no
FROM by_type
