SELECT md5(strftime(obs_time, '%Y-%m-%d %H:%M:%S') || '-' || governorate) AS solar_energy_key, governorate_key,
       CASE WHEN yr BETWEEN 1981 AND 2030 THEN yr * 10000 + mo * 100 + dy END AS date_key,
       obs_time, hr AS hour_of_day,
       allsky_sfc_sw_dwn AS all_sky_surface_shortwave_downward,
       clrsky_sfc_sw_dwn AS clear_sky_surface_shortwave_downward,
       allsky_sfc_sw_dni AS all_sky_surface_shortwave_direct_normal,
       allsky_sfc_sw_diff AS all_sky_surface_shortwave_diffuse, allsky_sfc_par_tot AS all_sky_surface_par_total,
       clrsky_sfc_par_tot AS clear_sky_surface_par_total, allsky_sfc_uva AS all_sky_surface_uva,
       allsky_sfc_uvb AS all_sky_surface_uvb, allsky_sfc_uv_index AS all_sky_surface_uv_index,
       CASE WHEN allsky_sfc_uv_index IS NULL THEN 'Unknown' WHEN allsky_sfc_uv_index <= 2 THEN 'Low'
            WHEN allsky_sfc_uv_index <= 5 THEN 'Moderate' WHEN allsky_sfc_uv_index <= 7 THEN 'High'
            WHEN allsky_sfc_uv_index <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_index_category,
       load_timestamp
FROM current_solar JOIN numbered_governorates USING (governorate)
