-- Pings and distinct plates per sensor and calendar hour, over every ping with a time.
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS n_pings,
    CAST(count(DISTINCT vehicle_id) AS BIGINT) AS n_vehicles
FROM pings WHERE ts IS NOT NULL
GROUP BY ALL
