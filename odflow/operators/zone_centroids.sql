-- Mean position and size of each density zone.
SELECT cluster_id, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon, CAST(count(*) AS BIGINT) AS n_sensors
FROM ({dbscan_zones}) WHERE cluster_id >= 0 GROUP BY cluster_id
