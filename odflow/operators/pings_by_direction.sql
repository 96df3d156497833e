-- Pings per direction, NULL included.
SELECT direction, CAST(count(*) AS BIGINT) AS n_pings FROM pings GROUP BY direction
