-- Trips of the first week of January 2026 under each threshold 15, 30, 45, 60 and 90 minutes.
WITH p AS (
    SELECT * FROM pings
    WHERE ts >= TIMESTAMP '2026-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-08 00:00:00'
      AND vehicle_id IS NOT NULL
), g AS (
    SELECT *, lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts, sensor_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS prev_ts
    FROM p
), x AS (
    SELECT g.*, t.gap_min,
        CASE WHEN prev_ts IS NULL OR date_diff('minute', prev_ts, ts) > t.gap_min THEN 1 ELSE 0 END AS is_start
    FROM g CROSS JOIN (VALUES (15), (30), (45), (60), (90)) t(gap_min)
), s AS (
    SELECT *, CAST(sum(is_start) OVER (PARTITION BY gap_min, vehicle_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trip_seq
    FROM x
), r AS (
    SELECT *,
        row_number() OVER (PARTITION BY gap_min, vehicle_id, trip_seq ORDER BY ts, sensor_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS r_first,
        row_number() OVER (PARTITION BY gap_min, vehicle_id, trip_seq ORDER BY ts DESC, sensor_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS r_last
    FROM s
)
SELECT CAST(gap_min AS INTEGER) AS gap_min, vehicle_id || '_' || CAST(trip_seq AS VARCHAR) AS trip_id, vehicle_id,
    min(ts) AS start_ts, max(ts) AS end_ts, date_diff('minute', min(ts), max(ts)) AS duration_min,
    CAST(count(*) AS BIGINT) AS n_pings,
    max(CASE WHEN r_first = 1 THEN sensor_id END) AS origin_sensor,
    max(CASE WHEN r_last = 1 THEN sensor_id END) AS dest_sensor
FROM r GROUP BY gap_min, vehicle_id, trip_seq
