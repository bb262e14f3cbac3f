-- The first valid message of every governorate and second, as a reading.
SELECT * EXCLUDE (copy_no) FROM sent_readings WHERE copy_no = 1
