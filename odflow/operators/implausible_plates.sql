-- Vehicles with at least one impossible move.
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS n_pings, CAST(count_if(is_move) AS BIGINT) AS n_moves, CAST(count_if(impossible) AS BIGINT) AS n_impossible,
    100.0 * count_if(impossible) / count_if(is_move) AS pct_impossible
FROM ({vehicle_moves}) GROUP BY vehicle_id HAVING count_if(impossible) > 0
