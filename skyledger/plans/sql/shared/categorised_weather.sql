-- The winning weather rows with their three categories.
SELECT *,
       CASE WHEN t2m IS NULL THEN 'Unknown' WHEN t2m < 10 THEN 'Cold' WHEN t2m < 20 THEN 'Mild'
            WHEN t2m < 30 THEN 'Warm' ELSE 'Hot' END AS temperature,
       CASE WHEN rh2m IS NULL THEN 'Unknown' WHEN rh2m < 30 THEN 'Dry' WHEN rh2m < 60 THEN 'Comfortable'
            ELSE 'Humid' END AS humidity,
       CASE WHEN prectotcorr IS NULL THEN 'Unknown' WHEN prectotcorr = 0 THEN 'No Rain'
            WHEN prectotcorr < 2.5 THEN 'Light Rain' WHEN prectotcorr < 10 THEN 'Moderate Rain'
            ELSE 'Heavy Rain' END AS precipitation
FROM current_weather
