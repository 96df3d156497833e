-- Zone origin-destination matrix of moving trips, split by weekend (DuckDB: Sunday 0, Saturday 6) and weekday starts.
WITH z AS ({sensor_zones}), t AS ({build_trips})
SELECT CASE WHEN dayofweek(t.start_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    o.zone AS origin_zone, o.centroid_lat AS origin_lat, o.centroid_lon AS origin_lon,
    d.zone AS dest_zone, d.centroid_lat AS dest_lat, d.centroid_lon AS dest_lon,
    CAST(count(*) AS BIGINT) AS n_trips, avg(t.duration_min) AS avg_duration_min
FROM t JOIN z o ON o.sensor_id = t.origin_sensor JOIN z d ON d.sensor_id = t.dest_sensor
WHERE t.origin_sensor <> t.dest_sensor
GROUP BY ALL
