-- Bounds and distinct counts of the three source tables, with the columns that fit each role.
WITH c AS (SELECT CASE WHEN NOT isnan(lat) THEN lat END AS lat, CASE WHEN NOT isnan(lon) THEN lon END AS lon FROM pings)
SELECT 'pings' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 'ts' AS time_column, 'lat' AS lat_column, 'lon' AS lon_column,
    'vehicle_id' AS vehicle_column, 'sensor_id' AS sensor_column,
    CAST(count(DISTINCT vehicle_id) AS BIGINT) AS n_vehicles, CAST(count(DISTINCT sensor_id) AS BIGINT) AS n_sensors,
    min(ts) AS min_ts, max(ts) AS max_ts, (SELECT min(lat) FROM c) AS min_lat, (SELECT max(lat) FROM c) AS max_lat,
    (SELECT min(lon) FROM c) AS min_lon, (SELECT max(lon) FROM c) AS max_lon
FROM pings
UNION ALL
SELECT 'readings', count(*), 'traffic_time', 'latitude', 'longitude', 'plate', 'sensor_serial', count(DISTINCT plate), count(DISTINCT sensor_serial),
    (SELECT min(ts) FROM ({parse_event_time})), (SELECT max(ts) FROM ({parse_event_time})),
    (SELECT min(lat) FROM ({normalize_coordinates})), (SELECT max(lat) FROM ({normalize_coordinates})),
    (SELECT min(lon) FROM ({normalize_coordinates})), (SELECT max(lon) FROM ({normalize_coordinates}))
FROM readings
UNION ALL
SELECT 'feed_lines', count(*), NULL, NULL, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL FROM feed_lines
