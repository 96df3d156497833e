-- Trips per threshold and their change against the 45-minute count, in percent.
WITH n AS (SELECT gap_min, CAST(count(*) AS BIGINT) AS n_trips FROM ({sweep_trips}) GROUP BY gap_min)
SELECT gap_min, n_trips, (n_trips / (SELECT n_trips FROM n WHERE gap_min = 45) - 1) * 100 AS pct_vs_baseline FROM n
