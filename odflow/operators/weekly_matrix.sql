-- Zone matrix of every week under one zoning of all sensors.
SELECT t.week_start, o.zone AS origin_zone, o.centroid_lat AS origin_lat, o.centroid_lon AS origin_lon,
    d.zone AS dest_zone, d.centroid_lat AS dest_lat, d.centroid_lon AS dest_lon,
    CAST(count(*) AS BIGINT) AS n_trips, avg(t.duration_min) AS avg_duration_min
FROM ({weekly_trips}) t JOIN ({sensor_zones}) o ON o.sensor_id = t.origin_sensor JOIN ({sensor_zones}) d ON d.sensor_id = t.dest_sensor
WHERE t.origin_sensor <> t.dest_sensor
GROUP BY ALL
