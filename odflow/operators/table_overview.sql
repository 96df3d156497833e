-- Shape of the readings table: its ten columns with their Spark SQL types, and the row count.
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, (SELECT CAST(count(*) AS BIGINT) FROM readings) AS n_rows, 10 AS n_columns
FROM (VALUES (1, 'sensor_serial', 'string'), (2, 'address', 'string'), (3, 'direction', 'string'), (4, 'traffic_time', 'string'),
    (5, 'latitude', 'string'), (6, 'longitude', 'string'), (7, 'plate', 'string'), (8, 'speed', 'double'),
    (9, 'speed_limit', 'double'), (10, 'loaded_at', 'timestamp_ntz')) c(position, column_name, data_type)
