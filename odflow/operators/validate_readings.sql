-- Rows of readings breaking each bronze rule.
WITH t AS (SELECT ts FROM ({parse_event_time})), c AS (SELECT lat, lon FROM ({normalize_coordinates})),
n AS (SELECT count(*) AS n FROM readings),
f AS (
    SELECT 'traffic_time' AS rule, (SELECT count(*) FROM t WHERE ts IS NULL) AS k
    UNION ALL SELECT 'latitude', (SELECT count(*) FROM c WHERE lat IS NULL)
    UNION ALL SELECT 'longitude', (SELECT count(*) FROM c WHERE lon IS NULL)
    UNION ALL SELECT 'plate', (SELECT count(*) FROM readings WHERE plate IS NULL)
)
SELECT rule, CAST(k AS BIGINT) AS n_failed, CASE WHEN n.n = 0 THEN 0.0 ELSE k * 100.0 / n.n END AS pct_failed, CAST(n.n AS BIGINT) AS n_rows FROM f, n
