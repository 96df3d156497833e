-- The ten busiest directed sensor pairs, ties by origin then destination.
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, origin_sensor, dest_sensor) AS INTEGER) AS rank,
    origin_sensor || '->' || dest_sensor AS corridor, origin_sensor, dest_sensor, n_trips
FROM (SELECT origin_sensor, dest_sensor, CAST(count(*) AS BIGINT) AS n_trips FROM ({build_trips}) GROUP BY ALL)
QUALIFY rank <= 10
