-- Fifty equal-width bins of speed from minimum to maximum, last bin closed, empty bins included.
WITH v AS (SELECT speed AS x FROM pings WHERE speed IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v),
c AS (
    SELECT CASE WHEN s.hi > s.lo THEN least(50, CAST(floor((v.x - s.lo) / s.w) AS BIGINT) + 1) ELSE 1 END AS bin, count(*) AS n
    FROM v, s GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.hi > s.lo THEN s.lo + (b.bin - 1) * s.w ELSE s.lo END AS bin_lo,
    CASE WHEN s.hi > s.lo THEN s.lo + b.bin * s.w ELSE s.lo END AS bin_hi,
    CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s, (SELECT range AS bin FROM range(1, 51)) b LEFT JOIN c ON c.bin = b.bin
WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR b.bin = 1)
