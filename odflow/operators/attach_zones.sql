-- Trips with the zone and zone centre of both end sensors.
WITH z AS ({sensor_zones})
SELECT t.trip_id, t.duration_min, t.origin_sensor, o.zone AS origin_zone, o.centroid_lat AS origin_clat, o.centroid_lon AS origin_clon,
    t.dest_sensor, d.zone AS dest_zone, d.centroid_lat AS dest_clat, d.centroid_lon AS dest_clon
FROM ({build_trips}) t JOIN z o ON o.sensor_id = t.origin_sensor JOIN z d ON d.sensor_id = t.dest_sensor
