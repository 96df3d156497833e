-- Each period ping with its vehicle's previous ping time and the minute boundaries since.
SELECT vehicle_id, ts, sensor_id, lat, lon, prev_ts, gap_min FROM ({trip_pings})
