-- Stays between successive trips that end and start in one zone, by zone and six-hour band of arrival.
WITH z AS ({sensor_zones}), t AS (
    SELECT *, lead(origin_sensor) OVER w AS next_sensor, lead(start_ts) OVER w AS next_ts
    FROM ({all_trips}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY trip_seq)
)
SELECT a.zone, a.centroid_lat AS lat, a.centroid_lon AS lon, CAST(hour(end_ts) // 6 AS INTEGER) AS band,
    count(*) AS n_stays, median(date_diff('minute', end_ts, next_ts)) AS median_min
FROM t JOIN z a ON a.sensor_id = t.dest_sensor JOIN z b ON b.sensor_id = t.next_sensor
WHERE a.cluster_id = b.cluster_id AND (a.cluster_id >= 0 OR (a.centroid_lat = b.centroid_lat AND a.centroid_lon = b.centroid_lon))
GROUP BY ALL
