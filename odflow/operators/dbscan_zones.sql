-- Density zones at 2 km with two points minimum: core points (at least one neighbour), their
-- connected components by recursive reachability, clusters numbered by smallest core id,
-- border points to the lowest adjacent cluster, the rest noise (-1).
WITH RECURSIVE
pts AS (SELECT * FROM ({sensor_catalog}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
nb AS (SELECT sensor_a, sensor_b FROM ({radius_neighbors})),
core AS (
    SELECT p.sensor_id FROM pts p LEFT JOIN nb ON nb.sensor_a = p.sensor_id
    GROUP BY p.sensor_id HAVING count(nb.sensor_b) + 1 >= 2
),
ce AS (
    SELECT nb.sensor_a AS a, nb.sensor_b AS b FROM nb
    JOIN core c1 ON c1.sensor_id = nb.sensor_a JOIN core c2 ON c2.sensor_id = nb.sensor_b
),
reach(a, b) AS (
    SELECT sensor_id, sensor_id FROM core
    UNION
    SELECT r.a, ce.b FROM reach r JOIN ce ON ce.a = r.b
),
root AS (SELECT a AS sensor_id, min(b) AS root FROM reach GROUP BY a),
num AS (SELECT root, CAST(dense_rank() OVER (ORDER BY root) - 1 AS BIGINT) AS cluster_id FROM (SELECT DISTINCT root FROM root)),
corelab AS (SELECT r.sensor_id, n.cluster_id FROM root r JOIN num n USING (root)),
border AS (
    SELECT nb.sensor_a AS sensor_id, min(cl.cluster_id) AS cluster_id
    FROM nb JOIN corelab cl ON cl.sensor_id = nb.sensor_b
    WHERE nb.sensor_a NOT IN (SELECT sensor_id FROM core)
    GROUP BY nb.sensor_a
),
lab AS (SELECT * FROM corelab UNION ALL SELECT * FROM border)
SELECT p.sensor_id, p.lat, p.lon, p.volume, CAST(coalesce(l.cluster_id, -1) AS BIGINT) AS cluster_id
FROM pts p LEFT JOIN lab l USING (sensor_id)
