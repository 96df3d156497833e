-- Zone origin-destination matrix of moving trips.
SELECT origin_zone, origin_clat AS origin_lat, origin_clon AS origin_lon, dest_zone, dest_clat AS dest_lat, dest_clon AS dest_lon,
    CAST(count(*) AS BIGINT) AS n_trips, avg(duration_min) AS avg_duration_min
FROM ({attach_zones}) WHERE origin_sensor <> dest_sensor
GROUP BY ALL
