SELECT governorate, obs_time,
       allsky_sfc_sw_dwn AS all_sky_surface_shortwave_downward,
       clrsky_sfc_sw_dwn AS clear_sky_surface_shortwave_downward,
       allsky_sfc_sw_dni AS all_sky_surface_shortwave_direct_normal,
       allsky_sfc_sw_diff AS all_sky_surface_shortwave_diffuse, allsky_sfc_par_tot AS all_sky_surface_par_total,
       clrsky_sfc_par_tot AS clear_sky_surface_par_total, allsky_sfc_uva AS all_sky_surface_uva,
       allsky_sfc_uvb AS all_sky_surface_uvb, allsky_sfc_uv_index AS all_sky_surface_uv_index,
       load_timestamp
FROM current_solar
