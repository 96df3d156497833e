-- Trips under way in every clock minute from their first to their last, and each date's busiest minute.
WITH m AS (
    SELECT unnest(generate_series(date_trunc('minute', start_ts), date_trunc('minute', end_ts), INTERVAL 1 MINUTE)) AS minute
    FROM ({all_trips})
), c AS (SELECT CAST(minute AS TIMESTAMP) AS minute, count(*) AS n_trips FROM m GROUP BY ALL)
SELECT minute, n_trips, row_number() OVER (PARTITION BY CAST(minute AS DATE) ORDER BY n_trips DESC, minute) = 1 AS is_day_peak FROM c
