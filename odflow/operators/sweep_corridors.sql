-- Top ten sensor corridors per threshold of the sweep, ranked by count, origin, destination.
SELECT gap_min, CAST(row_number() OVER (PARTITION BY gap_min ORDER BY n DESC, origin_sensor, dest_sensor) AS INTEGER) AS rank,
    origin_sensor || '->' || dest_sensor AS corridor
FROM (SELECT gap_min, origin_sensor, dest_sensor, count(*) AS n FROM ({sweep_trips}) GROUP BY ALL)
QUALIFY rank <= 10
