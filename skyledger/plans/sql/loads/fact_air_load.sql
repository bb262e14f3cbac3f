SELECT md5(strftime(obs_time, '%Y-%m-%d %H:%M:%S') || '-' || governorate) AS air_pollution_key, governorate_key,
       CASE WHEN year(obs_time) BETWEEN 1981 AND 2030 THEN strftime(obs_time, '%Y%m%d')::INT END AS date_key,
       obs_time, hour(obs_time)::INT AS hour_of_day,
       aqi AS air_quality_index, co AS carbon_monoxide, no1 AS nitrogen_monoxide, no2 AS nitrogen_dioxide,
       o3 AS ozone, so2 AS sulfur_dioxide, pm2_5 AS particulate_matter_2_5, pm10 AS particulate_matter_10,
       nh3 AS ammonia,
       CASE WHEN aqi <= 1 THEN 'Good' WHEN aqi <= 2 THEN 'Fair' WHEN aqi <= 3 THEN 'Moderate'
            WHEN aqi <= 4 THEN 'Poor' WHEN aqi <= 5 THEN 'Very Poor' ELSE 'Unknown' END AS air_quality_category,
       load_timestamp
FROM current_air JOIN numbered_governorates USING (governorate)
