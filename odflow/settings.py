"""Default parameters of the analyses.

These are the values the original study used; every operator takes them as arguments, so a
deployment can override any of them.
"""

# Study period: the first week of January 2026, start inclusive, end exclusive, wall clock.
PERIOD_START = "2026-01-01 00:00:00"
PERIOD_END = "2026-01-08 00:00:00"

# A silence longer than this many minutes (minute boundaries crossed) starts a new trip.
GAP_MIN = 45

# Silence thresholds of the sensitivity study, and the one the others are compared with.
SWEEP_GAPS = (15, 30, 45, 60, 90)
BASELINE_GAP = 45

# Corridor lists compared across thresholds hold this many entries; the busiest corridors are
# called stable when every other threshold shares at least MIN_OVERLAP of them with the baseline.
TOP_CORRIDORS = 10
MIN_OVERLAP = 8

# Density zoning: great-circle radius and minimum neighbourhood size (the point itself included).
EPS_KM = 2.0
MIN_SAMPLES = 2

# Mean Earth radius used by the haversine distance, in km.
EARTH_RADIUS_KM = 6371.0088

# Number of clusters for the k-means and average-linkage comparison models.
N_CLUSTERS = 3

# Zone names.
NOISE_ZONE = "Isolated"
ZONE_PREFIX = "Zone "
NETWORK_CENTRE = "Network centre"

# Development sample fraction.
SAMPLE_FRACTION = 0.01

# Headers of the delivered text files, in order.
FEED_COLUMNS = (
    "sensor_serial",
    "address",
    "direction",
    "traffic_time",
    "latitude",
    "longitude",
    "plate",
    "speed",
    "speed_limit",
)

# A straight-line speed between two sensors that no vehicle reaches, in km/h.
MAX_KMH = 200.0

# Zoning radii of the radius study, in metres.
STUDY_RADII_M = (500, 1000, 2000, 3000, 5000)
