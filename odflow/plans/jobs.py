"""Jobs over a folder of source tables, one per analysis, with the study's default parameters.

Each job takes a SparkSession and the folder that holds the source tables as
``<name>.parquet`` (``pings``, ``readings``, ``feed_lines``) and returns a DataFrame. Jobs that
produce layers write them under a fresh folder in the cluster's shared folder (see
:func:`odflow.session.fresh_dir`) and return what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.operators import cleaning as CL
from odflow.operators import clustering as C
from odflow.operators import communities as CO
from odflow.operators import daily_vehicles as DV
from odflow.operators import distributions as D
from odflow.operators import flow_models as FM
from odflow.operators import forecast as FC
from odflow.operators import limits as LI
from odflow.operators import moves as M
from odflow.operators import paths as PA
from odflow.operators import profiling as P
from odflow.operators import routes as R
from odflow.operators import sensitivity as SE
from odflow.operators import spatial as S
from odflow.operators import temporal as TM
from odflow.operators import trips as T
from odflow.operators import volume_shifts as VS
from odflow.operators import weekly as W
from odflow.operators import zones as Z
from odflow.session import RoundTables, fresh_dir, shared_dir
from odflow.settings import BASELINE_GAP, MIN_OVERLAP, N_CLUSTERS, STUDY_RADII_M, SWEEP_GAPS, TOP_CORRIDORS
from odflow.plans import incremental as INC
from odflow.plans import layers as L
from odflow.plans.weekly import WeeklyMatrix
from odflow.sources.feed import parse_feed_lines
from odflow.sources.tables import read_layer, read_table, table_path, write_layer


def _write_together(outputs: list[tuple[DataFrame, str]]) -> None:
    """Write tables that do not depend on each other as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(write_layer, df, path) for df, path in outputs]:
            done.result()


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pings")


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return T.build_trips(_pings(spark, folder))


# --- trips -----------------------------------------------------------------------------------


def filter_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings of the study period."""
    return T.filter_period(_pings(spark, folder))


def ping_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each period ping with the previous ping time of its vehicle and the gap in minutes."""
    return T.ping_gaps(_pings(spark, folder)).drop("trip_seq")


def flag_trip_starts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each period ping flagged when it starts a trip (threshold 45 minutes)."""
    return T.flag_trip_starts(_pings(spark, folder))


def assign_trip_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each period ping with its trip number and trip id."""
    return T.assign_trip_ids(_pings(spark, folder))


def build_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips of the study period at 45 minutes, written as a table and read back."""
    out = f"{fresh_dir(spark, 'silver')}/trips"
    write_layer(_trips(spark, folder), out)
    return read_layer(spark, out)


def moving_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that end at a different sensor from their start."""
    return T.moving_trips(_trips(spark, folder))


def first_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three earliest trips."""
    return T.first_trips(_trips(spark, folder))


def trip_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline trip figures."""
    return T.trip_statistics(_trips(spark, folder))


def top_sensor_corridors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest sensor corridors."""
    return T.top_sensor_corridors(_trips(spark, folder))


def sweep_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under each threshold of the sensitivity study, from one pass."""
    return T.sweep_trips(_pings(spark, folder))


# --- sensors and zones -----------------------------------------------------------------------


def density_labels(pings: DataFrame) -> DataFrame:
    """Sensor catalog of all pings, zoned by DBSCAN (2 km, two points), materialised.

    Columns: sensor_id, lat, lon, volume, cluster_id. Sensors without a position are left out.
    """
    # Zoning uses the points several times; the pings behind them are read once.
    points = S.located_points(S.sensor_catalog(pings)).checkpoint(eager=True)
    labelled = C.dbscan_zones(points).withColumnRenamed("id", "sensor_id")
    return labelled.select("sensor_id", "lat", "lon", "volume", "cluster_id").checkpoint(eager=True)


def gold_zones(pings: DataFrame) -> DataFrame:
    """The gold sensor table of all pings' sensors, materialised."""
    return Z.sensor_zones(density_labels(pings)).checkpoint(eager=True)


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return gold_zones(_pings(spark, folder))


def _trips_and_zones(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Trips and the gold sensor table, both materialised, built side by side.

    The zoning runs a series of small rounds over the sensors while segmentation is one large
    pass over the pings; neither needs the other, so their jobs are submitted together.
    """
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        # A written table, unlike a checkpoint, lets each reader take only the columns it needs.
        trips = pool.submit(lambda: RoundTables(spark, "trips").keep(_trips(spark, folder)))
        zones = pool.submit(_zones, spark, folder)
        return trips.result(), zones.result()


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return Z.zone_od_matrix(*_trips_and_zones(spark, folder))


def sensor_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """One position and the ping volume per sensor."""
    return S.sensor_catalog(_pings(spark, folder))


def radius_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sensors within 2 km."""
    points = S.located_points(S.sensor_catalog(_pings(spark, folder)))
    return S.radius_neighbors(points).select(
        F.col("id_a").alias("sensor_a"), F.col("id_b").alias("sensor_b"), "distance_km"
    )


def dbscan_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Density zones of the sensors."""
    shared_dir(spark)
    return density_labels(_pings(spark, folder))


def name_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zone name of each sensor."""
    shared_dir(spark)
    return Z.name_zones(density_labels(_pings(spark, folder))).select("sensor_id", "cluster_id", "zone")


def zone_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and size of each zone."""
    shared_dir(spark)
    return Z.zone_centroids(density_labels(_pings(spark, folder)))


def sensor_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold sensor table, written as a table and read back."""
    out = f"{fresh_dir(spark, 'gold')}/sensor_zones"
    write_layer(_zones(spark, folder), out)
    return read_layer(spark, out)


def cluster_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zones, clustered and noise sensors."""
    shared_dir(spark)
    return Z.cluster_summary(density_labels(_pings(spark, folder)))


def attach_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the zones of their end sensors."""
    return Z.attach_zones(*_trips_and_zones(spark, folder))


def zone_od_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone origin-destination matrix, written as a gold table and read back."""
    out = f"{fresh_dir(spark, 'gold')}/zone_od"
    write_layer(_matrix(spark, folder), out)
    return read_layer(spark, out)


def zone_od_by_daypart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone matrix split by the six-hour band in which trips start."""
    trips, zones = _trips_and_zones(spark, folder)
    matrix = Z.zone_od_matrix(trips.withColumn("band", TM.daypart_band(F.col("start_ts"))), zones, by=["band"])
    return matrix.select("band", TM.daypart_label(F.col("band")).alias("band_label"), *[c for c in matrix.columns if c != "band"])


def zone_od_by_day_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone matrix split into trips that start on weekend days and on weekdays."""
    trips, zones = _trips_and_zones(spark, folder)
    return Z.zone_od_matrix(trips.withColumn("day_type", TM.day_type(F.col("start_ts"))), zones, by=["day_type"])


def zone_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Departures against arrivals per zone and part of the day."""
    return Z.zone_balance(*_trips_and_zones(spark, folder))


def _all_trips_and_zones(spark: SparkSession, folder: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The given columns of the trips of all pings, and the gold sensor table, both materialised, built side by side."""
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        trips = pool.submit(lambda: RoundTables(spark, "trips").keep(T.all_trips(_pings(spark, folder)).select(*columns)))
        zones = pool.submit(_zones, spark, folder)
        return trips.result(), zones.result()


def od_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles by zones, day type and part of the day, with every subtotal."""
    return Z.od_subtotals(*_all_trips_and_zones(spark, folder, "trip_id", "vehicle_id", "start_ts", "duration_min", "origin_sensor", "dest_sensor"))


def zone_stays_job(spark: SparkSession, folder: str) -> DataFrame:
    """How long vehicles stay in each zone between trips, by part of the day of arrival."""
    return Z.zone_stays(*_all_trips_and_zones(spark, folder, "vehicle_id", "start_ts", "end_ts", "origin_sensor", "dest_sensor"))


def trips_under_way_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way in each minute of the data, and each date's peak."""
    return TM.trips_under_way(T.all_trips(_pings(spark, folder)))


def speeding_by_limit_in_force_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speeding share per sensor, missing limits taken from the last one reported."""
    return LI.speeding_by_limit_in_force(_pings(spark, folder))


def sensor_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's ten longest silences."""
    return TM.sensor_gaps(_pings(spark, folder))


def trip_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line length and mean speed of every moving trip."""
    return T.trip_lengths(_trips(spark, folder))


def inter_zone_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix rows between differently named zones."""
    return Z.inter_zone_flows(_matrix(spark, folder))


def top_zone_corridors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest inter-zone flows."""
    return Z.top_zone_corridors(_matrix(spark, folder))


def zone_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map nodes."""
    return Z.zone_nodes(_zones(spark, folder))


def flow_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map edges."""
    return Z.flow_edges(_matrix(spark, folder))


def map_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The map's nodes and edges, each written as a table, returned as one element table."""
    out = fresh_dir(spark, "map")
    trips, zones = _trips_and_zones(spark, folder)
    matrix = Z.zone_od_matrix(trips, zones)
    _write_together([(Z.zone_nodes(zones), f"{out}/zone_nodes"), (Z.flow_edges(matrix), f"{out}/flow_edges")])
    return Z.map_elements(read_layer(spark, f"{out}/zone_nodes"), read_layer(spark, f"{out}/flow_edges"))


# --- threshold sensitivity -------------------------------------------------------------------


def _swept(spark: SparkSession, folder: str) -> DataFrame:
    return T.sweep_trips(_pings(spark, folder), SWEEP_GAPS)


def _overlap(spark: SparkSession, folder: str) -> DataFrame:
    swept = _swept(spark, folder)
    lists = SE.corridor_lists(T.top_sensor_corridors(swept, k=TOP_CORRIDORS, by=["gap_min"]))
    return SE.corridor_overlap(lists, SWEEP_GAPS, BASELINE_GAP)


def baseline_variation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count change per threshold against the 45-minute baseline."""
    return SE.baseline_variation(SE.trip_counts(_swept(spark, folder), SWEEP_GAPS), BASELINE_GAP)


def corridor_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of each threshold's top ten corridors with the baseline's."""
    return _overlap(spark, folder)


def sensitivity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold study, written as an analysis table and read back."""
    out = f"{fresh_dir(spark, 'analysis')}/sensitivity"
    write_layer(SE.sensitivity_report(_pings(spark, folder), SWEEP_GAPS, BASELINE_GAP), out)
    return read_layer(spark, out)


def stability_verdict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the busiest corridors are stable across thresholds."""
    return SE.stability_verdict(_overlap(spark, folder), BASELINE_GAP, MIN_OVERLAP)


def radius_sensitivity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zones, noise, separation and traffic between zones under each zoning radius, written as a table."""
    tables = RoundTables(spark, "radius")
    shared_dir(spark)
    points = _points(spark, folder)
    pairs = tables.keep(Z.sensor_pair_counts(_trips(spark, folder)))

    def zoned(radius_m: int) -> tuple[DataFrame, DataFrame]:
        labelled = C.dbscan_zones(points, radius_m / 1000).withColumn("radius_m", F.lit(radius_m)).checkpoint(eager=True)
        return labelled, C.silhouette(labelled).select(F.lit(radius_m).alias("radius_m"), "silhouette")

    # The radii are independent; their small rounds are submitted together.
    with ThreadPoolExecutor(max_workers=len(STUDY_RADII_M)) as pool:
        labelled, scores = [reduce(DataFrame.unionByName, parts) for parts in zip(*pool.map(zoned, STUDY_RADII_M))]
    figures = Z.radius_figures(labelled.withColumnRenamed("id", "sensor_id"), pairs).join(scores, "radius_m")
    out = f"{fresh_dir(spark, 'analysis')}/radius_sensitivity"
    write_layer(figures.select("radius_m", "n_zones", "n_noise", "largest_zone", "silhouette", "pct_inter_zone"), out)
    return read_layer(spark, out)


# --- weeks -----------------------------------------------------------------------------------


def weekly_od_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's traffic against the first week's, written as a table."""
    trips = T.weekly_trips(_pings(spark, folder)).withColumn("start_date", F.to_date("start_ts"))
    pairs = RoundTables(spark, "weeks").keep(Z.sensor_pair_counts(trips, ["week_start", "start_date"]))
    out = f"{fresh_dir(spark, 'analysis')}/weekly_validation"
    write_layer(W.weekly_validation(pairs, _zones(spark, folder)), out)
    return read_layer(spark, out)


def weekly_od_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone matrix of every week after taking all readings, one batch per week of landing."""
    store = WeeklyMatrix(spark, fresh_dir(spark, "weekly"))
    store.run(_readings(spark, folder))
    return store.matrix().select("week_start", *Z.MATRIX_KEYS, "n_trips", "avg_duration_min")


# --- moves between sensors -------------------------------------------------------------------


def implausible_plates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plates with moves that no vehicle could make."""
    return M.implausible_plates(_pings(spark, folder))


def congestion_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean speeds of the latest week beside their forecast from the weeks before."""
    return FC.congestion_forecast(_pings(spark, folder))


def corridor_travel_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median travel time per link and hour of the day."""
    return M.corridor_travel_times(_pings(spark, folder))


def fastest_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least travel time between any two sensors over the links' usual times."""
    links = M.corridor_travel_times(_pings(spark, folder)).select("from_sensor", "to_sensor", F.col("link_median_s").alias("seconds"))
    return PA.fastest_paths(links.distinct())


def frequent_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor sequences that at least five vehicles followed within a trip."""
    return R.frequent_routes(T.trip_passages(_pings(spark, folder)))


def traffic_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors grouped by the trips between them instead of by distance."""
    shared_dir(spark)
    return CO.traffic_communities(Z.sensor_pair_counts(T.all_trips(_pings(spark, folder))))


# --- flow models -----------------------------------------------------------------------------


def balanced_od_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's zone flows estimated from its departures and arrivals, beside the counted ones."""
    pairs = RoundTables(spark, "weeks").keep(Z.sensor_pair_counts(T.weekly_trips(_pings(spark, folder)), ["week_start"]))
    return FM.balanced_matrix(Z.matrix_of_pairs(pairs, _zones(spark, folder), ["week_start"]))


def expected_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flows between zones against those that volume and distance let expect."""
    pairs = Z.sensor_pair_counts(T.all_trips(_pings(spark, folder)))
    return FM.expected_flows(Z.matrix_of_pairs(pairs, _zones(spark, folder)))


def vehicles_in_any_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicles of every span of days, from stored daily sketches."""
    return DV.vehicles_in_ranges(RoundTables(spark, "vehicles").keep(DV.vehicle_sketches(_pings(spark, folder))))


def volume_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of each sensor's daily volume."""
    return VS.volume_shifts(_pings(spark, folder))


# --- time views ------------------------------------------------------------------------------


def trips_by_daypart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per six-hour band of the day."""
    return TM.trips_by_daypart(_trips(spark, folder))


def trips_by_day_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday trips."""
    return TM.trips_by_day_type(_trips(spark, folder))


def trips_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per calendar hour of start."""
    return TM.trips_by_hour(_trips(spark, folder))


def temporal_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three time views from trips built once, each written as a table, returned as one table."""
    out = fresh_dir(spark, "temporal")
    trips = RoundTables(spark, "trips").keep(_trips(spark, folder).select("start_ts"))
    _write_together(
        [
            (TM.trips_by_daypart(trips), f"{out}/trips_by_daypart"),
            (TM.trips_by_day_type(trips), f"{out}/trips_by_day_type"),
            (TM.trips_by_hour(trips), f"{out}/trips_by_hour"),
        ]
    )
    return TM.temporal_views(
        read_layer(spark, f"{out}/trips_by_daypart"),
        read_layer(spark, f"{out}/trips_by_day_type"),
        read_layer(spark, f"{out}/trips_by_hour"),
    )


def sensor_hourly_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings and plates per sensor and calendar hour over all pings."""
    return TM.sensor_hourly_volume(_pings(spark, folder))


def pings_by_direction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings per traffic direction."""
    return TM.pings_by_direction(_pings(spark, folder))


# --- profiling and distributions -------------------------------------------------------------

PING_NUMERIC = ("lat", "lon", "speed", "speed_limit")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def table_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the readings table."""
    return P.table_overview(_readings(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the readings."""
    return P.null_profile(_readings(spark, folder))


def rank_null_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings columns with missing values, worst first."""
    return P.rank_null_columns(P.null_profile(_readings(spark, folder)))


def spatiotemporal_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time and coordinate ranges of the pings."""
    return P.spatiotemporal_bounds(_pings(spark, folder))


def entity_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings, vehicles and sensors, exactly."""
    return P.entity_counts(_pings(spark, folder))


def audit_by_column_role_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and distinct counts of the three source tables, by columns found by name."""
    known = {"pings": {"time": "ts", "vehicle": "vehicle_id"}, "readings": {"vehicle": "plate"}, "feed_lines": {}}
    return reduce(DataFrame.unionByName, [P.audit_by_column_role(read_table(spark, folder, name), name, roles) for name, roles in known.items()])


def approx_entity_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pings exactly, vehicles and sensors approximately."""
    return P.approx_entity_counts(_pings(spark, folder))


def numeric_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, sum, count and mean of the numeric ping columns."""
    return P.numeric_summary(_pings(spark, folder), PING_NUMERIC)


def describe_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of the numeric ping columns."""
    return P.describe_numeric(_pings(spark, folder), PING_NUMERIC)


def categorical_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each readings text column."""
    return P.categorical_cardinality(_readings(spark, folder))


def detect_datetime_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings text columns that hold date-times."""
    return P.detect_datetime_columns(_readings(spark, folder))


def top_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent values of each readings text column."""
    return P.top_values(_readings(spark, folder))


def speed_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-bin histogram of measured speed."""
    return D.value_histogram(_pings(spark, folder), "speed", 50)


def speed_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of measured speed."""
    return D.value_density(_pings(spark, folder), "speed", 200)


def speed_boxplot_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of measured speed."""
    return D.boxplot_outliers(_pings(spark, folder), "speed")


def approx_speed_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of measured speed."""
    return D.approx_quantiles(_pings(spark, folder), "speed", [0.25, 0.5, 0.75, 0.99], ["q25", "q50", "q75", "q99"]).withColumnRenamed(
        "n", "n_values"
    )


def approx_trip_duration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of trip duration."""
    trips = _trips(spark, folder)
    return D.approx_quantiles(trips, "duration_min", [0.5, 0.95], ["p50_duration_min", "p95_duration_min"]).withColumnRenamed(
        "n", "n_trips"
    )


# --- raw readings, the delivered feed and bronze ---------------------------------------------


def normalize_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw coordinate texts with their values."""
    return CL.normalize_coordinates(_readings(spark, folder))


def parse_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time texts with their values."""
    return CL.parse_event_time(_readings(spark, folder))


def clean_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze from all readings, written partitioned by reading date, with its quarantine."""
    out = fresh_dir(spark, "bronze")
    L.write_bronze(_readings(spark, folder), out)
    return L.read_bronze(spark, out).select(*CL.BRONZE_COLUMNS)


def validate_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rule failure counts of the readings, written as this run's report."""
    out = f"{fresh_dir(spark, 'validation')}/report"
    write_layer(CL.validate_readings(_readings(spark, folder)), out)
    return read_layer(spark, out)


def read_feed_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the delivered feed; malformed lines are written to a quarantine table."""
    rows, quarantine, _ = parse_feed_lines(read_table(spark, folder, "feed_lines"))
    write_layer(quarantine, f"{fresh_dir(spark, 'feed')}/quarantine")
    return rows


def csv_to_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the delivered feed into a new raw Parquet table."""
    target = f"{fresh_dir(spark, 'raw')}/readings"
    lines = read_table(spark, folder, "feed_lines")
    return L.csv_to_parquet(spark, lines, target)


def dev_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% sample of whole vehicle histories of the pings."""
    return L.dev_sample(_pings(spark, folder), f"{fresh_dir(spark, 'sample')}/pings")


def readings_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the raw readings, with the null profile and a sample written alongside."""
    return L.readings_audit(spark, _readings(spark, folder), fresh_dir(spark, "audit"))


def od_matrix_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings to bronze, silver, gold zones and the gold zone matrix."""
    return L.run_layers(spark, table_path(folder, "readings"), fresh_dir(spark, "layers"))


# --- clustering comparison -------------------------------------------------------------------


def _points(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return S.located_points(S.sensor_catalog(_pings(spark, folder))).checkpoint(eager=True)


def _density_points(spark: SparkSession, folder: str) -> DataFrame:
    return C.dbscan_zones(_points(spark, folder)).checkpoint(eager=True)


def kmeans_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means groups of the sensors on plain degrees."""
    return C.kmeans_zones(_points(spark, folder), N_CLUSTERS).withColumnRenamed("id", "sensor_id")


def agglomerative_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three average-linkage groups of the sensors on plain degrees."""
    return C.agglomerative_zones(_points(spark, folder), N_CLUSTERS).withColumnRenamed("id", "sensor_id")


def silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle silhouette of the density zones."""
    return C.silhouette(_density_points(spark, folder))


def sampled_silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the density zones estimated from a sample of up to 10,000 points."""
    return C.sampled_silhouette(_density_points(spark, folder))


def compare_clusterings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Density zones, k-means and average linkage side by side, written as a table."""
    points = _points(spark, folder)
    builders = (
        lambda: C.dbscan_zones(points).checkpoint(eager=True),
        lambda: points.join(C.kmeans_zones(points, N_CLUSTERS), "id").checkpoint(eager=True),
        lambda: points.join(C.agglomerative_zones(points, N_CLUSTERS), "id").checkpoint(eager=True),
    )
    # The three models are independent; their jobs are submitted together and run side by side.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        density, kmeans, linkage = [f.result() for f in [pool.submit(b) for b in builders]]
    table = C.compare_models(
        [
            ("DBSCAN", density, "Density-based, great-circle distance, 2 km radius, two points minimum; far sensors are noise"),
            ("K-Means", kmeans, "Spherical groups of similar spread in plain degrees, k = 3; every sensor assigned"),
            ("Agglomerative", linkage, "Average linkage in plain degrees, cut at k = 3; every sensor assigned"),
        ]
    )
    out = f"{fresh_dir(spark, 'analysis')}/model_comparison"
    write_layer(table, out)
    return read_layer(spark, out)


# --- incremental layers ----------------------------------------------------------------------


def incremental_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze built by appending the readings one load day at a time; the table after the last day."""
    bronze = INC.IncrementalBronze(spark, fresh_dir(spark, "incremental-bronze"))
    bronze.run(_readings(spark, folder))
    return bronze.table()


def trips_upsert_late_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips after merging every load day of readings, late readings included."""
    root = fresh_dir(spark, "trips-upsert")
    store = INC.upsert_late_trips(spark, _readings(spark, folder), f"{root}/bronze", f"{root}/trips")
    return store.trips()
