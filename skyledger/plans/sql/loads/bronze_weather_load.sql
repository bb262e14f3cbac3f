SELECT file_name, line_no, load_no, f[1] AS city, f[2]::DATE AS obs_date,
       f[3]::DOUBLE AS t2m, f[4]::DOUBLE AS t2mdew, f[5]::DOUBLE AS t2mwet, f[6]::DOUBLE AS ts,
       f[7]::DOUBLE AS t2m_range, f[8]::DOUBLE AS t2m_max, f[9]::DOUBLE AS t2m_min, f[10]::DOUBLE AS qv2m,
       f[11]::DOUBLE AS rh2m, f[12]::DOUBLE AS prectotcorr, f[13]::DOUBLE AS ps, f[14]::DOUBLE AS ws10m,
       f[15]::DOUBLE AS ws10m_max, f[16]::DOUBLE AS ws10m_min
FROM judged_lines
WHERE dataset = 'weather' AND reason IS NULL
