-- Map nodes: real zones at their centres and the mean of all sensors.
WITH z AS ({sensor_zones})
SELECT zone, min(centroid_lat) AS lat, min(centroid_lon) AS lon, false AS is_centre FROM z WHERE cluster_id >= 0 GROUP BY zone
UNION ALL
SELECT 'Network centre', avg(lat), avg(lon), true FROM z
