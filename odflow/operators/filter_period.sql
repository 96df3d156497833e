-- Pings of the first week of January 2026, all nine columns.
SELECT sensor_id, address, direction, ts, lat, lon, vehicle_id, speed, speed_limit FROM pings
WHERE ts >= TIMESTAMP '2026-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-08 00:00:00'
