-- Trips per calendar hour of start.
SELECT date_trunc('hour', start_ts) AS hour_start, CAST(count(*) AS BIGINT) AS n_trips FROM ({build_trips}) GROUP BY ALL
