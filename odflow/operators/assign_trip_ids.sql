-- Each period ping with its trip number and trip id at a 45-minute threshold.
SELECT vehicle_id, ts, sensor_id, lat, lon, trip_seq, vehicle_id || '_' || CAST(trip_seq AS VARCHAR) AS trip_id FROM ({trip_pings})
