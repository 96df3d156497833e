-- Trips per six-hour band of their start hour.
SELECT CAST(floor(hour(start_ts) / 6) AS INTEGER) AS band,
    ['overnight', 'morning', 'afternoon', 'evening'][CAST(floor(hour(start_ts) / 6) AS INTEGER) + 1] AS band_label,
    CAST(count(*) AS BIGINT) AS n_trips
FROM ({build_trips}) GROUP BY ALL
