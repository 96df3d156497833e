-- Stored trips after every merge equal the full trip build over the bronze of all readings.
WITH pings AS ({clean_readings})
SELECT * FROM ({build_trips})
