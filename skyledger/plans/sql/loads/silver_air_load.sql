SELECT governorate, obs_time,
       aqi AS air_quality_index, co AS carbon_monoxide, no1 AS nitrogen_monoxide, no2 AS nitrogen_dioxide,
       o3 AS ozone, so2 AS sulfur_dioxide, pm2_5 AS particulate_matter_2_5, pm10 AS particulate_matter_10,
       nh3 AS ammonia,
       load_timestamp
FROM current_air
