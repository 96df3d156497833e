-- Trips of every week counted from 2026-01-01, each week a period of its own, at a 45-minute threshold.
WITH p AS (
    SELECT *, DATE '2026-01-01' + CAST(7 * floor(date_diff('day', DATE '2026-01-01', CAST(ts AS DATE)) / 7.0) AS INTEGER) AS week_start
    FROM pings WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL
), g AS (
    SELECT *, date_diff('minute', lag(ts) OVER (PARTITION BY vehicle_id, week_start ORDER BY ts), ts) AS gap_min FROM p
), n AS (
    SELECT *, sum(CASE WHEN gap_min <= 45 THEN 0 ELSE 1 END)
        OVER (PARTITION BY vehicle_id, week_start ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_seq
    FROM g
)
SELECT week_start, vehicle_id, trip_seq, min(ts) AS start_ts, date_diff('minute', min(ts), max(ts)) AS duration_min,
    first(sensor_id ORDER BY ts, sensor_id) AS origin_sensor, last(sensor_id ORDER BY ts, sensor_id) AS dest_sensor
FROM n GROUP BY week_start, vehicle_id, trip_seq
