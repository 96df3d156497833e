-- Moving trips with the haversine distance between their end pings and the mean speed.
WITH t AS ({build_trips}), l AS (
    SELECT *, 2 * 6371.0088 * asin(least(1.0, sqrt(
        pow(sin((radians(dest_lat) - radians(origin_lat)) / 2), 2)
        + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin((radians(dest_lon) - radians(origin_lon)) / 2), 2)))) AS length_km
    FROM t WHERE origin_sensor <> dest_sensor
)
SELECT trip_id, vehicle_id, start_ts, duration_min, origin_sensor, dest_sensor, length_km,
    CASE WHEN duration_min > 0 THEN length_km * 60.0 / duration_min END AS speed_kmh
FROM l
