-- The zone matrix computed from the cleaned readings in place of the pings.
WITH pings AS ({clean_readings})
SELECT * FROM ({zone_od_matrix})
