-- Each week's trips, busiest corridors and zone matrix against those of the week of 2026-01-01.
WITH t AS MATERIALIZED ({weekly_trips}), m AS MATERIALIZED ({weekly_matrix}),
w AS (
    SELECT week_start, count(DISTINCT CAST(start_ts AS DATE)) AS n_days, count(*) AS n_trips, avg(duration_min) AS avg_duration_min
    FROM t GROUP BY week_start
), top AS (
    SELECT week_start, origin_sensor, dest_sensor FROM t GROUP BY week_start, origin_sensor, dest_sensor
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, origin_sensor, dest_sensor) <= 10
), shared AS (
    SELECT a.week_start, count(*) AS n FROM top a JOIN top b USING (origin_sensor, dest_sensor)
    WHERE b.week_start = DATE '2026-01-01' GROUP BY a.week_start
), s AS (
    SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY week_start) AS share FROM m
), common AS (
    SELECT a.week_start, sum(CASE WHEN b.share IS NULL THEN 0.0 ELSE least(a.share, b.share) END) AS overlap
    FROM s a LEFT JOIN (SELECT * FROM s WHERE week_start = DATE '2026-01-01') b
        USING (origin_zone, origin_lat, origin_lon, dest_zone, dest_lat, dest_lon)
    GROUP BY a.week_start
)
SELECT w.week_start, CAST(w.n_days AS INTEGER) AS n_days, CAST(w.n_trips AS BIGINT) AS n_trips, w.avg_duration_min,
    (w.n_trips / (SELECT CAST(n_trips AS DOUBLE) FROM w WHERE week_start = DATE '2026-01-01') - 1) * 100 AS pct_vs_baseline,
    CAST(coalesce(shared.n, 0) AS INTEGER) AS top_overlap,
    CASE WHEN EXISTS (SELECT 1 FROM m WHERE week_start = DATE '2026-01-01') THEN common.overlap END AS matrix_overlap
FROM w LEFT JOIN shared USING (week_start) LEFT JOIN common USING (week_start)
