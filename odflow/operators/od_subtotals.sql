-- Trips and distinct vehicles by zone of origin and destination, day type and six-hour band, with every subtotal.
WITH z AS ({sensor_zones}), t AS (
    SELECT t.vehicle_id, o.zone AS origin_zone, d.zone AS dest_zone,
        CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, CAST(hour(start_ts) // 6 AS INTEGER) AS band
    FROM ({all_trips}) t JOIN z o ON o.sensor_id = t.origin_sensor JOIN z d ON d.sensor_id = t.dest_sensor
    WHERE t.origin_sensor <> t.dest_sensor
)
SELECT origin_zone, dest_zone, day_type, band, count(*) AS n_trips, count(DISTINCT vehicle_id) AS n_vehicles
FROM t GROUP BY CUBE (origin_zone, dest_zone, day_type, band)
HAVING count(*) > 0
