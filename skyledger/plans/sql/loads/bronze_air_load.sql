SELECT file_name, line_no, load_no, f[1] AS city, f[2]::TIMESTAMP AS obs_time,
       f[3]::DOUBLE AS aqi, f[4]::DOUBLE AS co, f[5]::DOUBLE AS no1, f[6]::DOUBLE AS no2, f[7]::DOUBLE AS o3,
       f[8]::DOUBLE AS so2, f[9]::DOUBLE AS pm2_5, f[10]::DOUBLE AS pm10, f[11]::DOUBLE AS nh3
FROM judged_lines
WHERE dataset = 'air' AND reason IS NULL
