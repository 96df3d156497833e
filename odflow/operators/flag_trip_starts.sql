-- Each period ping with its trip-start flag at a 45-minute threshold.
SELECT vehicle_id, ts, sensor_id, lat, lon, gap_min, CAST(is_start AS INTEGER) AS is_start FROM ({trip_pings})
