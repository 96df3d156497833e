-- Departures by origin zone and start band, arrivals by destination zone and end band.
WITH z AS ({sensor_zones}), t AS (SELECT * FROM ({build_trips}) WHERE origin_sensor <> dest_sensor),
both_ends AS (SELECT t.* FROM t JOIN z o ON o.sensor_id = t.origin_sensor JOIN z d ON d.sensor_id = t.dest_sensor),
ends AS (
    SELECT origin_sensor AS sensor_id, start_ts AS moment, 1 AS leaves FROM both_ends
    UNION ALL SELECT dest_sensor, end_ts, 0 FROM both_ends
)
SELECT z.zone, z.centroid_lat AS lat, z.centroid_lon AS lon, hour(moment)::INTEGER // 6 AS band,
    ['overnight', 'morning', 'afternoon', 'evening'][hour(moment)::INTEGER // 6 + 1] AS band_label,
    sum(leaves)::BIGINT AS n_departures, sum(1 - leaves)::BIGINT AS n_arrivals, sum(2 * leaves - 1)::BIGINT AS net_departures
FROM ends JOIN z USING (sensor_id) GROUP BY ALL
