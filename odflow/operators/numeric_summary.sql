-- Minimum, maximum, sum, count and mean of the numeric ping columns.
SELECT column_name, min(v) AS min_value, max(v) AS max_value, sum(v) AS sum_value, CAST(count(v) AS BIGINT) AS n_values,
    CASE WHEN count(v) = 0 THEN 0.0 ELSE sum(v) / count(v) END AS mean_value
FROM (SELECT lat, lon, speed, speed_limit FROM pings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (lat, lon, speed, speed_limit))
GROUP BY column_name
