-- Zones, clustered sensors and noise sensors of the density zoning.
SELECT CAST(count(DISTINCT cluster_id) FILTER (WHERE cluster_id >= 0) AS BIGINT) AS n_zones,
    CAST(count(*) FILTER (WHERE cluster_id >= 0) AS BIGINT) AS n_clustered,
    CAST(count(*) FILTER (WHERE cluster_id = -1) AS BIGINT) AS n_noise
FROM ({dbscan_zones})
