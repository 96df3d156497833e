-- Mean great-circle silhouette of the density zones, noise left out.
WITH d AS (SELECT sensor_id AS id, lat, lon, cluster_id FROM ({dbscan_zones}) WHERE cluster_id >= 0),
pc AS (
    SELECT a.id, a.cluster_id AS own, b.cluster_id AS other,
        avg(2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))) AS m
    FROM d a JOIN d b ON a.id <> b.id GROUP BY ALL
),
ab AS (SELECT id, max(m) FILTER (WHERE own = other) AS a, min(m) FILTER (WHERE own <> other) AS b FROM pc GROUP BY id),
s AS (
    SELECT d.id, CASE WHEN ab.a IS NULL OR ab.b IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0 ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
    FROM d LEFT JOIN ab USING (id)
)
SELECT CASE WHEN (SELECT count(DISTINCT cluster_id) FROM d) >= 2 THEN avg(s) END AS silhouette,
    CAST(count(*) AS BIGINT) AS n_points, CAST((SELECT count(DISTINCT cluster_id) FROM d) AS BIGINT) AS n_clusters
FROM s
