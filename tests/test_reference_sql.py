"""Each query against the same query stated in plain SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from odflow.plans import jobs
from odflow.sqlref import reference_sql
from tests.oracle import assert_same

TRIP_QUERIES = [
    "filter_period",
    "ping_gaps",
    "flag_trip_starts",
    "assign_trip_ids",
    "build_trips",
    "moving_trips",
    "first_trips",
    "trip_statistics",
    "top_sensor_corridors",
    "sweep_trips",
    "trips_by_daypart",
    "trips_by_day_type",
    "trips_by_hour",
    "temporal_profile",
]

ZONE_QUERIES = [
    "sensor_catalog",
    "radius_neighbors",
    "dbscan_zones",
    "name_zones",
    "zone_centroids",
    "sensor_zones",
    "cluster_summary",
    "attach_zones",
    "zone_od_matrix",
    "inter_zone_flows",
    "top_zone_corridors",
    "zone_nodes",
    "flow_edges",
    "map_layers",
    "silhouette",
    "zone_od_by_daypart",
    "zone_od_by_day_type",
    "zone_balance",
    "sensor_gaps",
    "trip_lengths",
    "implausible_plates",
    "corridor_travel_times",
    "weekly_od_validation",
    "speeding_by_limit_in_force",
    "trips_under_way",
    "od_subtotals",
    "zone_stays",
]

STUDY_QUERIES = ["baseline_variation", "corridor_overlap", "sensitivity_report", "stability_verdict"]

PROFILE_QUERIES = [
    "pings_by_direction",
    "table_overview",
    "null_profile",
    "rank_null_columns",
    "spatiotemporal_bounds",
    "entity_counts",
    "numeric_summary",
    "describe_numeric",
    "categorical_cardinality",
    "detect_datetime_columns",
    "top_values",
    "speed_histogram",
    "speed_density",
    "speed_boxplot_outliers",
    "sensor_hourly_volume",
]

READINGS_QUERIES = [
    "normalize_coordinates",
    "parse_event_time",
    "clean_readings",
    "validate_readings",
    "readings_audit",
    "audit_by_column_role",
    "od_matrix_end_to_end",
]

ALL = TRIP_QUERIES + ZONE_QUERIES + STUDY_QUERIES + PROFILE_QUERIES + READINGS_QUERIES


@pytest.mark.parametrize("name", ALL)
def test_smallest_tables(spark, sf_tiny, name):
    assert_same(getattr(jobs, f"{name}_job")(spark, sf_tiny), sf_tiny, reference_sql(name))


# The odd tables carry NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("name", TRIP_QUERIES + PROFILE_QUERIES + READINGS_QUERIES + ["sensor_catalog", "sensor_gaps", "zone_balance", "zone_od_matrix", "zone_od_by_daypart", "trip_lengths", "implausible_plates", "corridor_travel_times", "weekly_od_validation", "speeding_by_limit_in_force", "trips_under_way", "od_subtotals", "zone_stays"])
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, f"{name}_job")(spark, odd_dir), odd_dir, reference_sql(name))
