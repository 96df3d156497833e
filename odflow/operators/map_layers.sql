-- The map's nodes and edges as one table of drawable elements.
SELECT 'node' AS kind, zone AS name, lat, lon, CAST(NULL AS DOUBLE) AS to_lat, CAST(NULL AS DOUBLE) AS to_lon,
    CAST(NULL AS BIGINT) AS volume, CAST(NULL AS DOUBLE) AS weight
FROM ({zone_nodes})
UNION ALL SELECT 'edge', origin_zone || '->' || dest_zone, origin_lat, origin_lon, dest_lat, dest_lon, n_trips, weight FROM ({flow_edges})
