"""The weekly refresh: every week's zone matrix kept current while readings land.

Readings are taken in batches. A batch is appended to bronze; trips are cut again only for the weeks it
brought readings for, from minute rows kept of every batch; sensors are zoned anew, since one new sensor can
join two zones; and all matrices are put together from small counts per week and pair of sensors. After each
batch the tables equal a full rebuild over all readings taken so far.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.operators import spatial as S
from odflow.operators import trips as T
from odflow.operators import zones as Z
from odflow.operators.clustering import dbscan_zones
from odflow.plans.incremental import STORE_SCHEMAS, IncrementalBronze, load_days
from odflow.session import CommitLog, remove_path, shared_dir
from odflow.settings import GAP_MIN, PERIOD_START

PLACES_SCHEMA = "sensor_id string, lat double, lon double, ts timestamp_ntz, n bigint"
PAIRS_SCHEMA = "origin_sensor string, dest_sensor string, n_trips bigint, total_min bigint"
WEEK = "week_start"


class WeeklyMatrix:
    """Bronze, trips, sensor zones and zone matrices by week, under one folder.

    ``bronze`` is an :class:`IncrementalBronze`. ``places``, ``minutes``, ``trips``, ``pairs``, ``sensor_zones`` and
    ``matrix`` have one folder per batch. Those of ``places`` and ``minutes`` sum up the batch's own readings; those of
    ``trips`` and ``pairs`` hold the weeks that the batch cut again.
    ``_applied`` logs each finished batch with the batch that last cut each week. A batch that was being
    written when a run stopped is written again, and readers see finished batches only.
    """

    def __init__(self, spark: SparkSession, root: str, gap_min: int = GAP_MIN, first_day: str = PERIOD_START):
        shared_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap_min = gap_min
        self.first_day = first_day
        self.bronze = IncrementalBronze(spark, f"{self.root}/bronze")
        self._log = CommitLog(spark, f"{self.root}/_applied")
        self._made: set[int] = set()

    def state(self) -> tuple[int, dict[str, int]]:
        """Last finished batch, and for each week with trips the batch that last cut them."""
        last = self._log.latest()
        return (last[0], json.loads(last[1])) if last else (-1, {})

    def _path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/v={batch}"

    def _write(self, df: DataFrame, table: str, batch: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = self._path(table, batch)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _latest(self, table: str, weeks: dict[str, int], schema: str) -> DataFrame:
        """The rows of each week from the batch that last cut it."""
        schema = f"{schema}, {WEEK} date"
        if not weeks:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self._path(table, batch)}/{WEEK}={week}" for week, batch in weeks.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)

    def trips(self) -> DataFrame:
        """Current trips of all weeks."""
        return self._latest("trips", self.state()[1], T.TRIPS_SCHEMA).select(WEEK, *T.TRIP_COLUMNS)

    def matrix(self) -> DataFrame:
        """Current zone matrix of every week."""
        batch = self.state()[0]
        if batch < 0:
            raise ValueError("no batch has been taken yet")
        return self.spark.read.parquet(self._path("matrix", batch))

    def _sensor_zones(self, batch: int) -> DataFrame:
        """Zones of all sensors reported up to ``batch``, from the positions kept of each batch.

        Only volumes change while no sensor is new or has another position; the last zones then stay.
        """
        places = self.spark.read.schema(PLACES_SCHEMA).parquet(*[self._path("places", b) for b in range(batch + 1)])
        points = S.located_points(S.catalog_of_places(places)).checkpoint(eager=True)
        if batch > 0:
            last = self.spark.read.parquet(self._path("sensor_zones", batch - 1)).drop("volume")
            if points.withColumnRenamed("id", "sensor_id").join(last, ["sensor_id", "lat", "lon"], "left_anti").isEmpty():
                return last.join(points.select(F.col("id").alias("sensor_id"), "volume"), "sensor_id")
        # A lone first sensor is noise; zoning needs two.
        labelled = dbscan_zones(points) if points.count() > 1 else points.withColumn("cluster_id", F.lit(-1).cast("long"))
        return Z.sensor_zones(labelled.withColumnRenamed("id", "sensor_id"))

    def apply(self, batch: int) -> None:
        """Bring the tables up to bronze batch ``batch``, the one after the last finished."""
        cut = self.state()[1]
        landed = self.bronze.pings(batch)
        self._write(S.sensor_places(landed), "places", batch)
        # Zones and trips only share their input, so their jobs are submitted together.
        with ThreadPoolExecutor(max_workers=2) as pool:
            zoned = pool.submit(lambda: self._write(self._sensor_zones(batch), "sensor_zones", batch))
            weeks = cut | pool.submit(self._cut_weeks, landed, batch).result()
            zones = zoned.result()
        self._write(Z.matrix_of_pairs(self._latest("pairs", weeks, PAIRS_SCHEMA), zones, [WEEK]), "matrix", batch)
        self._log.record(batch, json.dumps(weeks))
        self._made.add(batch)
        self._drop_replaced(batch, cut, weeks)

    def _cut_weeks(self, landed: DataFrame, batch: int) -> dict[str, int]:
        """Cut the trips of the weeks that ``landed`` has readings of, and count them by pair of sensors."""
        own = T.weekly_minutes(landed, self.first_day).sortWithinPartitions(WEEK, "vehicle_id", "_m")
        touched = [r[0] for r in self._write(own, "minutes", batch, (WEEK,)).select(WEEK).distinct().collect()]
        trips = self._write(T.trips_by_week(self._minutes(touched, batch), self.gap_min), "trips", batch, (WEEK,))
        pairs = self._write(Z.sensor_pair_counts(trips, [WEEK]), "pairs", batch, (WEEK,))
        return {r[0].isoformat(): batch for r in pairs.select(WEEK).distinct().collect()}

    def _minutes(self, weeks: list[dt.date], batch: int) -> DataFrame:
        """The minute rows of ``weeks`` from all batches up to ``batch``.

        They are brought together by vehicle and week, which is all that merging them and cutting trips needs:
        the rows move once, and a vehicle's rows stay side by side. A vehicle has at most one row per minute and batch.
        """
        stored = self.spark.read.schema(f"{STORE_SCHEMAS['minutes']}, {WEEK} date").option("basePath", f"{self.root}/minutes")
        minutes = stored.parquet(*[self._path("minutes", b) for b in range(batch + 1)]).where(F.col(WEEK).isin(weeks))
        return T.merged_minutes(minutes.repartition("vehicle_id", WEEK), [WEEK])

    def _drop_replaced(self, batch: int, before: dict[str, int], now: dict[str, int]) -> None:
        """Remove what this object wrote and the new batch replaces."""
        for week, old in before.items():
            if old in self._made and now[week] != old:
                for table in ("trips", "pairs"):
                    remove_path(self.spark, f"{self._path(table, old)}/{WEEK}={week}")
        if batch - 1 in self._made:
            for table in ("sensor_zones", "matrix"):
                remove_path(self.spark, self._path(table, batch - 1))

    def run(self, readings: DataFrame, max_batches: int | None = None) -> int:
        """Take all readings that landed, one batch per week of landing; return the number of batches.

        Batches that an earlier run appended to bronze but did not finish come first.
        """
        waiting = list(range(self.state()[0] + 1, self.bronze.state()[0] + 1))[:max_batches]
        for batch in waiting:
            self.apply(batch)
        first = dt.date.fromisoformat(self.first_day[:10])
        ends = sorted({day + dt.timedelta(days=6 - (day - first).days % 7) for day in load_days(self.bronze.unloaded(readings))})
        done = len(waiting)
        for end in ends[: None if max_batches is None else max_batches - done]:
            if self.bronze.append(readings, end):
                self.apply(self.bronze.state()[0])
                done += 1
        return done
