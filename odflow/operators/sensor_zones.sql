-- Gold sensor table: position, volume, cluster, zone name and zone centre (own position for noise).
WITH d AS ({dbscan_zones}),
c AS (SELECT cluster_id, avg(lat) AS clat, avg(lon) AS clon FROM d WHERE cluster_id >= 0 GROUP BY cluster_id)
SELECT d.sensor_id, d.lat, d.lon, d.volume, d.cluster_id,
    CASE WHEN d.cluster_id < 0 THEN 'Isolated' ELSE 'Zone ' || chr(CAST(65 + d.cluster_id AS INTEGER)) END AS zone,
    coalesce(c.clat, d.lat) AS centroid_lat, coalesce(c.clon, d.lon) AS centroid_lon
FROM d LEFT JOIN c USING (cluster_id)
