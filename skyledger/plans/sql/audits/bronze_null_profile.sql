WITH cells AS (
    SELECT 'bronze_air' AS table_name, * FROM (SELECT COLUMNS(* EXCLUDE load_timestamp)::VARCHAR FROM bronze_air)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_solar', * FROM (SELECT COLUMNS(* EXCLUDE load_timestamp)::VARCHAR FROM bronze_solar)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_weather', * FROM (SELECT COLUMNS(* EXCLUDE load_timestamp)::VARCHAR FROM bronze_weather)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '-999.0' AND column_name != 'city') AS fill_count
FROM cells
GROUP BY ALL
