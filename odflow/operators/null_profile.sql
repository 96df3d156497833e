-- NULL count and percentage per column of readings.
WITH n AS (SELECT count(*) AS n FROM readings),
u AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE sensor_serial IS NULL) AS sensor_serial, count(*) FILTER (WHERE address IS NULL) AS address,
    count(*) FILTER (WHERE direction IS NULL) AS direction, count(*) FILTER (WHERE traffic_time IS NULL) AS traffic_time,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude, count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE plate IS NULL) AS plate, count(*) FILTER (WHERE speed IS NULL) AS speed,
    count(*) FILTER (WHERE speed_limit IS NULL) AS speed_limit, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
    FROM readings) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CASE WHEN n.n = 0 THEN 0.0 ELSE n_null * 100.0 / n.n END AS pct_null FROM u, n
