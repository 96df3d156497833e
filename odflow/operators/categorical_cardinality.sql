-- Distinct values of each text column of readings and their share of the rows.
WITH n AS (SELECT count(*) AS n FROM readings),
d AS (
    SELECT column_name, count(DISTINCT v) AS n_distinct
    FROM (SELECT sensor_serial, address, direction, traffic_time, latitude, longitude, plate FROM readings)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (sensor_serial, address, direction, traffic_time, latitude, longitude, plate))
    GROUP BY column_name
)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, CASE WHEN n.n = 0 THEN 0.0 ELSE n_distinct * 100.0 / n.n END AS pct_distinct,
    n_distinct > 50 AS high_cardinality
FROM d, n
