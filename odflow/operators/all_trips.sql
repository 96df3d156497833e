-- Trips of all pings at a 45-minute threshold, without a period; shared by the queries below.
WITH p AS (SELECT * FROM pings WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL),
g AS (SELECT *, date_diff('minute', lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts), ts) AS gap_min FROM p),
n AS (
    SELECT *, sum(CASE WHEN gap_min <= 45 THEN 0 ELSE 1 END)
        OVER (PARTITION BY vehicle_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_seq
    FROM g
)
SELECT vehicle_id, trip_seq, min(ts) AS start_ts, max(ts) AS end_ts, date_diff('minute', min(ts), max(ts)) AS duration_min,
    first(sensor_id ORDER BY ts, sensor_id) AS origin_sensor, last(sensor_id ORDER BY ts, sensor_id) AS dest_sensor
FROM n GROUP BY vehicle_id, trip_seq
