-- Per threshold, how many of its top ten corridors are in the 45-minute top ten.
WITH c AS ({sweep_corridors})
SELECT t.gap_min, CAST(count(b.corridor) AS INTEGER) AS top_overlap
FROM (SELECT DISTINCT gap_min FROM c) t
LEFT JOIN c a ON a.gap_min = t.gap_min
LEFT JOIN (SELECT corridor FROM c WHERE gap_min = 45) b ON b.corridor = a.corridor
GROUP BY t.gap_min
