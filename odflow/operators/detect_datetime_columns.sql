-- The readings' time column, accepted when under half its rows are NULL or unparsed.
WITH p AS (
    SELECT traffic_time AS t,
        CASE WHEN regexp_full_match(traffic_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(traffic_time, '%d/%m/%Y %H:%M:%S')
             WHEN regexp_full_match(traffic_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(traffic_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM readings
)
SELECT 'traffic_time' AS column_name, CAST(count(ts) AS BIGINT) AS n_parsed, CAST(count(*) FILTER (WHERE t IS NOT NULL AND ts IS NULL) AS BIGINT) AS n_unparsed,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM p HAVING count(*) - count(ts) < count(*) * 0.5
