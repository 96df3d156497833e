-- Bronze pings: readings whose time and both coordinates parse, typed and renamed.
SELECT sensor_serial AS sensor_id, address, direction, ts, lat, lon, plate AS vehicle_id, speed, speed_limit
FROM (
    SELECT r.*, t.ts, c.lat, c.lon
    FROM (SELECT row_number() OVER () AS rid, * FROM readings) r
    POSITIONAL JOIN (SELECT ts FROM ({parse_event_time})) t
    POSITIONAL JOIN (SELECT lat, lon FROM ({normalize_coordinates})) c
)
WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
