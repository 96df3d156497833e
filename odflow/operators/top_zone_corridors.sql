-- The three busiest flows between differently named zones.
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, origin_zone, origin_lat, origin_lon, dest_zone, dest_lat, dest_lon) AS INTEGER) AS rank, *
FROM ({inter_zone_flows})
QUALIFY rank <= 3
