SELECT * EXCLUDE appended_at FROM counted_readings
