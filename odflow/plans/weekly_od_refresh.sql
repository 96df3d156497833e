-- The weekly zone matrices of the cleaned readings.
WITH pings AS MATERIALIZED ({clean_readings})
SELECT * FROM ({weekly_matrix})
