-- Hourly mean speeds of the latest week, and forecasts between the sensor's earlier mean and that of the weekday and hour.
WITH p AS (
    SELECT sensor_id, date_trunc('hour', ts) AS h, speed, CAST(floor(date_diff('day', DATE '2026-01-01', CAST(ts AS DATE)) / 7.0) AS INTEGER) AS week
    FROM pings WHERE ts IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)
), old AS (SELECT sensor_id, dayofweek(h) AS d, hour(h) AS hr, speed FROM p WHERE week < (SELECT max(week) FROM p)),
s AS (SELECT sensor_id, d, hr, count(*) AS n, avg(speed) AS mean, var_pop(speed) * count(*) AS within FROM old GROUP BY ALL),
u AS (SELECT sensor_id, count(*) AS all_n, avg(speed) AS usual FROM old GROUP BY ALL),
v AS (
    SELECT s.sensor_id, all_n, usual, sum(within) / nullif(all_n - count(*), 0) AS noise, sum(n * (mean - usual) ** 2) / nullif(count(*) - 1, 0) AS between_,
        (all_n - sum(n * n) / all_n) / nullif(count(*) - 1, 0) AS typical_n
    FROM s JOIN u ON s.sensor_id IS NOT DISTINCT FROM u.sensor_id GROUP BY s.sensor_id, u.sensor_id, all_n, usual
), w AS (SELECT *, CASE WHEN noise IS NOT NULL AND between_ IS NOT NULL THEN greatest(0.0, (between_ - noise) / typical_n) END AS spread FROM v),
a AS (SELECT sensor_id, h, avg(speed) AS mean_speed FROM p WHERE week = (SELECT max(week) FROM p) GROUP BY ALL)
SELECT a.sensor_id, a.h AS hour_start, mean_speed, usual + coalesce(n * spread / nullif(n * spread + noise, 0) * (mean - usual), 0) AS forecast_speed
FROM a JOIN w ON a.sensor_id IS NOT DISTINCT FROM w.sensor_id
LEFT JOIN s ON a.sensor_id IS NOT DISTINCT FROM s.sensor_id AND dayofweek(a.h) = s.d AND hour(a.h) = s.hr
