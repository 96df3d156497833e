-- Pings of the first week of January 2026 with a vehicle, each with its gap in minute
-- boundaries crossed since the vehicle's previous ping (DuckDB counts boundaries in date_diff),
-- its trip-start flag at 45 minutes and its trip number (a RANGE running sum, so pings sharing
-- a time share a trip). Shared by the trip queries below; not a query of its own.
WITH p AS (
    SELECT * FROM pings
    WHERE ts >= TIMESTAMP '2026-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-08 00:00:00'
      AND vehicle_id IS NOT NULL
), g AS (
    SELECT *,
        lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts, sensor_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS prev_ts
    FROM p
), f AS (
    SELECT *, date_diff('minute', prev_ts, ts) AS gap_min,
        CASE WHEN prev_ts IS NULL OR date_diff('minute', prev_ts, ts) > 45 THEN 1 ELSE 0 END AS is_start
    FROM g
)
SELECT *,
    CAST(sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trip_seq
FROM f
