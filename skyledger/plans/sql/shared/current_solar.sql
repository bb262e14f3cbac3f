-- The winning bronze solar row of every key.
SELECT * FROM keyed_solar
WHERE governorate IS NOT NULL AND obs_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY governorate, obs_time
    ORDER BY load_timestamp DESC, allsky_sfc_sw_dwn DESC, clrsky_sfc_sw_dwn DESC, allsky_sfc_sw_dni DESC,
             allsky_sfc_sw_diff DESC, allsky_sfc_par_tot DESC, clrsky_sfc_par_tot DESC, allsky_sfc_uva DESC,
             allsky_sfc_uvb DESC, allsky_sfc_uv_index DESC
) = 1
