WITH sites AS (
    SELECT *
    FROM (SELECT governorate, avg(allsky_sfc_sw_dwn) AS avg_irradiance FROM measured_solar GROUP BY ALL)
    JOIN (SELECT governorate, avg(pm2_5) AS avg_pm2_5 FROM measured_air GROUP BY ALL) USING (governorate)
    JOIN (SELECT governorate, avg((t2m >= 10 AND t2m < 30)::INT) AS comfortable_share
          FROM measured_weather GROUP BY ALL)
         USING (governorate)
    WHERE COLUMNS(*) IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY round(avg_irradiance::DECIMAL(30, 9), 6) DESC) AS sun_rank,
           rank() OVER (ORDER BY round(avg_pm2_5::DECIMAL(30, 9), 6)) AS air_rank,
           rank() OVER (ORDER BY round(comfortable_share::DECIMAL(30, 9), 6) DESC) AS comfort_rank
    FROM sites
)
SELECT *, rank() OVER (ORDER BY sun_rank + air_rank + comfort_rank) AS overall_rank FROM ranked
