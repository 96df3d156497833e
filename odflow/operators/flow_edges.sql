-- Map edges between two different real zones, weighted against the busiest matrix row.
WITH m AS ({zone_od_matrix})
SELECT origin_zone, origin_lat, origin_lon, dest_zone, dest_lat, dest_lon, n_trips, avg_duration_min,
    greatest(2.0, 12.0 * n_trips / (SELECT max(n_trips) FROM m)) AS weight
FROM m WHERE origin_zone <> dest_zone AND origin_zone <> 'Isolated' AND dest_zone <> 'Isolated'
