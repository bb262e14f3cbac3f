-- The winning bronze weather row of every key.
SELECT * FROM keyed_weather
WHERE governorate IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY governorate, obs_date
    ORDER BY load_timestamp DESC, t2m DESC, t2mdew DESC, t2mwet DESC, ts DESC, t2m_range DESC, t2m_max DESC,
             t2m_min DESC, qv2m DESC, rh2m DESC, prectotcorr DESC, ps DESC, ws10m DESC, ws10m_max DESC, ws10m_min DESC
) = 1
