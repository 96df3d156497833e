-- The twelve-figure threshold study.
WITH t AS ({sweep_trips}),
st AS (
    SELECT gap_min, CAST(count(*) AS BIGINT) AS n_trips, avg(duration_min) AS avg_duration_min,
        quantile_cont(duration_min, 0.5) AS median_duration_min, quantile_cont(duration_min, 0.95) AS p95_duration_min,
        CAST(count(*) FILTER (WHERE origin_sensor = dest_sensor) AS BIGINT) AS n_same_sensor,
        100.0 * count(*) FILTER (WHERE origin_sensor = dest_sensor) / count(*) AS pct_same_sensor,
        CAST(count(DISTINCT (origin_sensor, dest_sensor)) AS BIGINT) AS n_od_pairs, avg(n_pings) AS avg_pings
    FROM t GROUP BY gap_min
),
lists AS (SELECT gap_min, list(corridor ORDER BY rank) AS top_corridors FROM ({sweep_corridors}) GROUP BY gap_min),
v AS ({baseline_variation}),
o AS ({corridor_overlap})
SELECT st.gap_min, st.n_trips, avg_duration_min, median_duration_min, p95_duration_min, n_same_sensor, pct_same_sensor,
    n_od_pairs, avg_pings, lists.top_corridors, v.pct_vs_baseline, o.top_overlap
FROM st JOIN lists USING (gap_min) JOIN v USING (gap_min) JOIN o USING (gap_min)
