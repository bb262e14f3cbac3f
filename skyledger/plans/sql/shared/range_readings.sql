-- The readings in the dashboard's default range.
SELECT * FROM weather_readings
WHERE recorded_at BETWEEN TIMESTAMPTZ '2025-11-15 06:00:00Z' AND TIMESTAMPTZ '2025-11-15 12:00:00Z'
