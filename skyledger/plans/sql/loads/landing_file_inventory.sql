WITH names AS (
    SELECT DISTINCT file_name,
           CASE WHEN contains(lower(file_name), 'air_pollution') THEN 'air_pollution'
                WHEN contains(lower(file_name), 'solar_energy') THEN 'solar_energy'
                WHEN contains(lower(file_name), 'weather') THEN 'weather'
                ELSE 'other' END AS file_class
    FROM landing_files
    WHERE folder IN ('lake', 'inbox') AND ends_with(file_name, '.csv')
)
SELECT file_class, count(file_name) AS file_count, (SELECT count(*) FROM names) AS total_files
FROM (VALUES ('air_pollution'), ('solar_energy'), ('weather'), ('other')) AS classes(file_class)
LEFT JOIN names USING (file_class)
GROUP BY file_class
