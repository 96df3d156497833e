-- The three earliest trips, ties by trip id.
SELECT * FROM ({build_trips}) ORDER BY start_ts, trip_id LIMIT 3
