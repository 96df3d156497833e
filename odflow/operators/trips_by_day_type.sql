-- Trips starting on weekend days (DuckDB numbers Sunday 0, Saturday 6) against other days.
SELECT day_type, n_trips, n_trips * 100.0 / sum(n_trips) OVER () AS pct_trips
FROM (
    SELECT CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, CAST(count(*) AS BIGINT) AS n_trips
    FROM ({build_trips}) GROUP BY ALL
)
