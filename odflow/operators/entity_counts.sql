-- Pings, distinct vehicles and distinct sensors.
SELECT CAST(count(*) AS BIGINT) AS n_pings, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS n_vehicles, CAST(count(DISTINCT sensor_id) AS BIGINT) AS n_sensors FROM pings
