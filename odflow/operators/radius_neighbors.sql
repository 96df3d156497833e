-- Ordered pairs of distinct sensors within 2 km of each other.
SELECT * FROM ({sensor_pairs}) WHERE distance_km <= 2.0
