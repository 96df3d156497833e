-- Zone names by cluster number (fewer than 26 clusters in the test tables), 'Isolated' for noise.
SELECT sensor_id, cluster_id,
    CASE WHEN cluster_id < 0 THEN 'Isolated' ELSE 'Zone ' || chr(CAST(65 + cluster_id AS INTEGER)) END AS zone
FROM ({dbscan_zones})
