-- Median travel time of possible moves within 45 minutes, per link and hour, against the link's median.
WITH m AS (
    SELECT from_sensor, sensor_id AS to_sensor, CAST(hour(from_ts) AS INTEGER) AS hour, seconds
    FROM ({vehicle_moves}) WHERE is_move AND NOT impossible AND date_diff('minute', from_ts, ts) <= 45
), l AS (SELECT from_sensor, to_sensor, median(seconds) AS link_median_s FROM m GROUP BY ALL)
SELECT from_sensor, to_sensor, hour, CAST(count(*) AS BIGINT) AS n_passages, median(seconds) AS median_s, link_median_s,
    median(seconds) / nullif(link_median_s, 0) AS delay_ratio
FROM m JOIN l USING (from_sensor, to_sensor) GROUP BY from_sensor, to_sensor, hour, link_median_s
