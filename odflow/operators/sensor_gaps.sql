-- The ten longest silences between successive distinct ping times of each sensor.
WITH times AS (SELECT DISTINCT sensor_id, ts FROM pings WHERE ts IS NOT NULL),
silences AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS from_ts, ts AS to_ts FROM times)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY to_ts - from_ts DESC, from_ts) AS rank,
    from_ts, to_ts, epoch(to_ts) - epoch(from_ts) AS silence_s
FROM silences WHERE from_ts IS NOT NULL QUALIFY rank <= 10
