-- Headline figures of the raw readings, times and coordinates read as the bronze rules read them.
WITH t AS (SELECT ts FROM ({parse_event_time})), c AS (SELECT lat, lon FROM ({normalize_coordinates}))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM readings) AS n_rows, 10 AS n_columns,
    (SELECT CAST(sum((sensor_serial IS NULL)::INT + (address IS NULL)::INT + (direction IS NULL)::INT + (traffic_time IS NULL)::INT
        + (latitude IS NULL)::INT + (longitude IS NULL)::INT + (plate IS NULL)::INT + (speed IS NULL)::INT
        + (speed_limit IS NULL)::INT + (loaded_at IS NULL)::INT) AS BIGINT) FROM readings) AS n_null_cells,
    (SELECT CAST(count(DISTINCT plate) AS BIGINT) FROM readings) AS n_vehicles,
    (SELECT CAST(count(DISTINCT sensor_serial) AS BIGINT) FROM readings) AS n_sensors,
    (SELECT min(ts) FROM t) AS min_ts, (SELECT max(ts) FROM t) AS max_ts,
    (SELECT min(lat) FROM c) AS min_lat, (SELECT max(lat) FROM c) AS max_lat,
    (SELECT min(lon) FROM c) AS min_lon, (SELECT max(lon) FROM c) AS max_lon
