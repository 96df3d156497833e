-- Minimum and mean overlap with the 45-minute top ten over the other thresholds; stable at 8.
SELECT CAST(min(top_overlap) AS INTEGER) AS min_overlap, avg(top_overlap) AS mean_overlap, min(top_overlap) >= 8 AS stable
FROM ({corridor_overlap}) WHERE gap_min <> 45
