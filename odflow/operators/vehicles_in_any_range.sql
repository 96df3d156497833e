-- Exact distinct vehicles of every span between two dates, which the estimates must come close to.
WITH v AS (SELECT DISTINCT CAST(ts AS DATE) AS d, vehicle_id FROM pings WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL),
d AS (SELECT DISTINCT d FROM v)
SELECT a.d AS from_date, b.d AS to_date, count(DISTINCT vehicle_id) AS exact
FROM d a JOIN d b ON a.d <= b.d JOIN v ON v.d BETWEEN a.d AND b.d GROUP BY ALL
