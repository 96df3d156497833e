-- Count, mean, sample deviation, min, exact quartiles and max of the numeric ping columns.
SELECT column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT lat, lon, speed, speed_limit FROM pings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (lat, lon, speed, speed_limit))
GROUP BY column_name
