SELECT file_name, line_no, load_no, f[1]::INT AS yr, f[2]::INT AS mo, f[3]::INT AS dy, f[4]::INT AS hr,
       f[5]::DOUBLE AS allsky_sfc_sw_dwn, f[6]::DOUBLE AS clrsky_sfc_sw_dwn, f[7]::DOUBLE AS allsky_sfc_sw_dni,
       f[8]::DOUBLE AS allsky_sfc_sw_diff, f[9]::DOUBLE AS allsky_sfc_par_tot, f[10]::DOUBLE AS clrsky_sfc_par_tot,
       f[11]::DOUBLE AS allsky_sfc_uva, f[12]::DOUBLE AS allsky_sfc_uvb, f[13]::DOUBLE AS allsky_sfc_uv_index,
       f[14] AS city
FROM judged_lines
WHERE dataset = 'solar' AND reason IS NULL
