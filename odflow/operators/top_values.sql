-- The ten most frequent values of each text column of readings, ties by value.
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank, value, n
FROM (
    SELECT column_name, v AS value, CAST(count(*) AS BIGINT) AS n
    FROM (UNPIVOT (SELECT sensor_serial, address, direction, traffic_time, latitude, longitude, plate FROM readings)
          ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY ALL
)
QUALIFY rank <= 10
