-- Time and coordinate ranges of the pings.
SELECT min(ts) AS min_ts, max(ts) AS max_ts, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon FROM pings
