-- Box-plot figures of speed with 1.5 IQR fences.
WITH v AS (SELECT speed AS x FROM pings WHERE speed IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.q1, f.med AS median, f.q3,
    min(v.x) FILTER (WHERE v.x >= f.lf) AS whisker_low, max(v.x) FILTER (WHERE v.x <= f.hf) AS whisker_high,
    CAST(count(v.x) FILTER (WHERE v.x < f.lf) AS BIGINT) AS n_low_outliers, CAST(count(v.x) FILTER (WHERE v.x > f.hf) AS BIGINT) AS n_high_outliers
FROM f LEFT JOIN v ON true GROUP BY f.q1, f.med, f.q3
