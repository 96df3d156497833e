-- Speeding share per sensor; a missing limit is the sensor's last reported one, the highest of its time.
WITH p AS (
    SELECT row_number() OVER () AS r, sensor_id, ts, CASE WHEN NOT isnan(speed) THEN speed END AS speed,
        CASE WHEN NOT isnan(speed_limit) THEN speed_limit END AS own
    FROM pings
), known AS (SELECT sensor_id, ts, max(own) AS taken FROM p WHERE own IS NOT NULL GROUP BY ALL),
f AS (SELECT p.*, k.taken FROM p ASOF LEFT JOIN known k ON p.sensor_id = k.sensor_id AND p.ts >= k.ts),
m AS (SELECT *, coalesce(own, taken) AS lim, speed IS NOT NULL AND coalesce(own, taken) IS NOT NULL AS measured FROM f)
SELECT sensor_id, count(*) FILTER (measured) AS n_measured, count(*) FILTER (measured AND own IS NULL) AS n_limit_taken,
    count(*) FILTER (measured AND speed > lim) AS n_speeding,
    100.0 * count(*) FILTER (measured AND speed > lim) / nullif(count(*) FILTER (measured), 0) AS pct_speeding
FROM m GROUP BY sensor_id
