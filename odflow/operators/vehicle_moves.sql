-- Every ping with a vehicle beside the vehicle's previous one; a move is a change of sensor, impossible above 200 km/h.
WITH s AS (
    SELECT vehicle_id, ts, sensor_id, lat, lon, lag(ts) OVER o AS from_ts, lag(sensor_id) OVER o AS from_sensor, lag(lat) OVER o AS from_lat, lag(lon) OVER o AS from_lon
    FROM pings WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL
    WINDOW o AS (PARTITION BY vehicle_id ORDER BY ts, sensor_id, lat NULLS FIRST, lon NULLS FIRST)
), d AS (
    SELECT *, coalesce(from_sensor <> sensor_id, false) AS is_move, date_diff('microsecond', from_ts, ts) / 1e6 AS seconds,
        CASE WHEN NOT (isnan(lat) OR isnan(lon) OR isnan(from_lat) OR isnan(from_lon)) THEN 2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(lat) - radians(from_lat)) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(from_lon)) / 2), 2)))) END AS km
    FROM s
)
SELECT *, is_move AND coalesce(km * 3600 / greatest(seconds, 1.0) > 200, false) AS impossible FROM d
