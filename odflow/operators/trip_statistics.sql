-- Headline trip figures with exact interpolated percentiles.
SELECT CAST(count(*) AS BIGINT) AS n_trips,
    avg(duration_min) AS avg_duration_min,
    quantile_cont(duration_min, 0.5) AS median_duration_min,
    quantile_cont(duration_min, 0.95) AS p95_duration_min,
    CAST(count(*) FILTER (WHERE origin_sensor = dest_sensor) AS BIGINT) AS n_same_sensor,
    CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE origin_sensor = dest_sensor) / count(*) END AS pct_same_sensor,
    CAST(count(DISTINCT (origin_sensor, dest_sensor)) AS BIGINT) AS n_od_pairs,
    avg(n_pings) AS avg_pings
FROM ({build_trips})
