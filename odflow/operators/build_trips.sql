-- Silver trips of the first week of January 2026 at a 45-minute threshold; ends from single
-- pings ordered by (ts, sensor_id, lat, lon), NULLs lowest.
WITH t AS (
{trip_pings}
), r AS (
    SELECT *,
        row_number() OVER (PARTITION BY vehicle_id, trip_seq ORDER BY ts, sensor_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS r_first,
        row_number() OVER (PARTITION BY vehicle_id, trip_seq ORDER BY ts DESC, sensor_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS r_last
    FROM t
), agg AS (
    SELECT vehicle_id, trip_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_pings
    FROM t GROUP BY vehicle_id, trip_seq
)
SELECT a.vehicle_id || '_' || CAST(a.trip_seq AS VARCHAR) AS trip_id, a.vehicle_id, a.start_ts, a.end_ts,
    date_diff('minute', a.start_ts, a.end_ts) AS duration_min, a.n_pings,
    o.sensor_id AS origin_sensor, o.lat AS origin_lat, o.lon AS origin_lon,
    d.sensor_id AS dest_sensor, d.lat AS dest_lat, d.lon AS dest_lon
FROM agg a
JOIN r o ON o.vehicle_id = a.vehicle_id AND o.trip_seq = a.trip_seq AND o.r_first = 1
JOIN r d ON d.vehicle_id = a.vehicle_id AND d.trip_seq = a.trip_seq AND d.r_last = 1
