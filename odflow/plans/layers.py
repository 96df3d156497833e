"""Layer-writing jobs: raw text to raw Parquet, readings to bronze, and the full bronze-to-gold run.

Each function takes explicit input and output paths. Writes go through Spark's commit
protocol, so an output appears whole or not at all, and a rerun with ``overwrite`` replaces it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.operators import cleaning as CL
from odflow.operators import trips as T
from odflow.operators import zones as Z
from odflow.operators.clustering import dbscan_zones
from odflow.operators.profiling import null_counts, null_profile_rows
from odflow.operators.spatial import located_points, sensor_catalog
from odflow.session import RoundTables, path_exists, shared_dir
from odflow.settings import EPS_KM, GAP_MIN, MIN_SAMPLES, PERIOD_END, PERIOD_START, SAMPLE_FRACTION
from odflow.sources.feed import parse_feed_lines
from odflow.sources.tables import publish_layer, read_layer, write_layer


def write_bronze(readings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Type readings and write bronze by reading date, with the quarantine in a partition of its own.

    One pass reads and parses each reading once. Rows are sorted by partition within each task
    before writing, so a task keeps one file open at a time and writes one file per date it
    holds; no shuffle is added, and a busy date is spread over all tasks instead of landing in one.
    """
    partitions = ["quarantined", "reading_date"]
    write_layer(CL.typed_layer(readings).sortWithinPartitions(*partitions), path, partitions, mode)


def _typed_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CL.LAYER_SCHEMA}, quarantined boolean, reading_date date").parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze pings with their date partition column (usable for partition pruning)."""
    return CL.bronze_rows(_typed_layer(spark, path), ["reading_date"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The readings that did not parse, with their raw values and the reason."""
    return CL.quarantined_rows(_typed_layer(spark, path))


def csv_to_parquet(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Convert landed feed lines once into a raw Parquet table; do nothing if the target exists.

    Malformed lines go to ``<target>_quarantine`` first. Both tables appear whole or not at all, so a
    run after a stop writes what is missing. Returns one row: the target, the row count of the
    table at the target after the job, and whether this run wrote it.
    """
    written = False
    if not path_exists(spark, target):
        rows, quarantine, _ = parse_feed_lines(lines)
        publish_layer(quarantine, f"{target}_quarantine")
        written = publish_layer(rows, target)
    n_rows = read_layer(spark, target).count()
    return spark.createDataFrame([(target, n_rows, written)], "target string, n_rows bigint, written boolean")


def dev_sample(df: DataFrame, target: str, fraction: float = SAMPLE_FRACTION, key: str = "vehicle_id") -> DataFrame:
    """Write the whole histories of a repeatable random subset of vehicles, unless a sample exists.

    Returns the sample stored at ``target``: the one just written, or the earlier one. A stopped write leaves
    nothing there.
    """
    publish_layer(CL.sample_vehicles(df, fraction, key), target)
    return read_layer(df.sparkSession, target)


def readings_audit(spark: SparkSession, readings: DataFrame, out_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Headline figures of the raw readings in one row; writes their null profile and a sample.

    Times and coordinates are read as the bronze rules read them, so bounds compare as times
    and numbers rather than as text; values that do not parse are ignored.
    """
    from odflow.functions.parsing import parse_coordinate, parse_day_first_time

    ts = parse_day_first_time(F.col("traffic_time"))
    lat = parse_coordinate(F.col("latitude"))
    lon = parse_coordinate(F.col("longitude"))
    figures = readings.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(len(readings.columns)).cast("int").alias("n_columns"),
        F.count_distinct("plate").cast("long").alias("n_vehicles"),
        F.count_distinct("sensor_serial").cast("long").alias("n_sensors"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
        F.array(*null_counts(readings)).alias("nulls"),
    )
    # One row, written so that the figures and the null profile come from the same pass.
    figures = RoundTables(spark, "audit").keep(figures)
    write_layer(null_profile_rows(figures, readings.columns), f"{out_dir}/null_profile")
    dev_sample(readings, f"{out_dir}/dev_sample", fraction, "plate")
    n_null_cells = F.aggregate("nulls", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_null_cells")
    return figures.select("n_rows", "n_columns", n_null_cells, *[c for c in figures.columns if c not in ("n_rows", "n_columns", "nulls")])


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer of one end-to-end run lives."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/pings"

    @property
    def trips(self) -> str:
        return f"{self.root}/silver/trips"

    @property
    def sensor_zones(self) -> str:
        return f"{self.root}/gold/sensor_zones"

    @property
    def zone_od(self) -> str:
        return f"{self.root}/gold/zone_od"


def run_layers(
    spark: SparkSession,
    readings_path: str,
    out_dir: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    gap_min: int = GAP_MIN,
    eps_km: float = EPS_KM,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """From raw readings, write bronze, silver trips, gold sensor zones and the gold zone matrix.

    Each layer is written and read back by the next one. Trips use the period's bronze
    partitions only; sensor zones use the sensors of all of bronze. A missing input stops the
    job before anything is written; a rerun replaces every layer. Returns the matrix.
    """
    shared_dir(spark)
    readings = read_layer(spark, readings_path)
    readings.schema  # resolves the input now: a missing path raises before any write
    paths = LayerPaths(out_dir)
    write_bronze(readings, paths.bronze)
    bronze = read_bronze(spark, paths.bronze)

    def silver() -> None:
        period = T.filter_period(bronze, start, end, date_col="reading_date").where(F.col("vehicle_id").isNotNull())
        write_layer(T.segment_trips(period.drop("reading_date"), gap_min), paths.trips)

    def gold_zones() -> None:
        points = located_points(sensor_catalog(bronze.drop("reading_date"))).checkpoint(eager=True)
        labelled = dbscan_zones(points, eps_km, min_samples).withColumnRenamed("id", "sensor_id")
        write_layer(Z.sensor_zones(labelled.select("sensor_id", "lat", "lon", "volume", "cluster_id")), paths.sensor_zones)

    # Trips and sensor zones both read bronze only; their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(silver), pool.submit(gold_zones)]:
            done.result()
    matrix = Z.zone_od_matrix(read_layer(spark, paths.trips), read_layer(spark, paths.sensor_zones))
    write_layer(matrix, paths.zone_od)
    return read_layer(spark, paths.zone_od)
