-- Matrix rows between differently named zones.
SELECT * FROM ({zone_od_matrix}) WHERE origin_zone <> dest_zone
