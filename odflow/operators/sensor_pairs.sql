-- Every ordered pair of distinct located sensors with its haversine distance in km.
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
    2 * 6371.0088 * asin(least(1.0, sqrt(
        pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
FROM ({sensor_catalog}) a JOIN ({sensor_catalog}) b ON a.sensor_id <> b.sensor_id
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
