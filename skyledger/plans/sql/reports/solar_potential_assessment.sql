WITH days AS (
    SELECT governorate, obs_time::DATE AS obs_date,
           sum(allsky_sfc_sw_dwn) AS received, sum(clrsky_sfc_sw_dwn) AS possible,
           count(*) FILTER (allsky_sfc_uv_index > 7) AS strong
    FROM measured_solar
    WHERE allsky_sfc_sw_dwn IS NOT NULL AND clrsky_sfc_sw_dwn IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 24
)
SELECT governorate, month(obs_date)::INT AS obs_month, count(*) AS complete_days, avg(received / 1000) AS avg_daily_kwh,
       min(received / 1000) AS min_daily_kwh, max(received / 1000) AS max_daily_kwh,
       sum(received) / nullif(sum(possible), 0) AS clear_sky_ratio, sum(strong)::BIGINT AS strong_uv_hours
FROM days
GROUP BY ALL
