-- One row per sensor over all pings: its earliest located ping's position and its ping volume.
WITH located AS (
    SELECT sensor_id, lat, lon,
        row_number() OVER (PARTITION BY sensor_id ORDER BY ts, lat, lon) AS r
    FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL
), vol AS (
    SELECT sensor_id, CAST(count(*) AS BIGINT) AS volume FROM pings GROUP BY sensor_id
)
SELECT v.sensor_id, l.lat, l.lon, v.volume
FROM vol v LEFT JOIN located l ON l.sensor_id = v.sensor_id AND l.r = 1
