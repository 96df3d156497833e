-- Gaussian kernel density of speed on 200 points, Scott bandwidth.
WITH v AS (SELECT speed AS x FROM pings WHERE speed IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT range AS i, s.lo + range * (s.hi - s.lo) / 199.0 AS gx, s.n, s.sd * pow(s.n, -0.2) AS h FROM s, range(0, 200) WHERE s.n >= 2 AND s.sd > 0)
SELECT CAST(g.i + 1 AS INTEGER) AS point_no, g.gx AS speed,
    sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.i, g.gx, g.n, g.h
