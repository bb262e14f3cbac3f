SELECT governorate, round(main_temp::VARCHAR::DECIMAL(30, 10), 1)::DOUBLE AS temperature, main_humidity AS humidity,
       round(wind_speed::VARCHAR::DECIMAL(30, 10), 2)::DOUBLE AS wind_speed, main_pressure AS pressure,
       weather_main AS weather_condition, recorded_at AS last_update
FROM range_readings
QUALIFY row_number() OVER (PARTITION BY governorate ORDER BY recorded_at DESC, reading_id DESC) = 1
