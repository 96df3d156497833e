"""Incremental layers: bronze kept current in load-time batches, and trips merged as readings land.

Readings land over time; ``loaded_at`` says when each row's load batch landed. Two stores keep
the layers current without rebuilding them from all readings on every run:

* :class:`IncrementalBronze` appends landed readings to bronze in batches, typed and quarantined
  exactly as the full cleaning run does.
* :class:`TripStore` keeps the trips of the study period. A batch of new pings replaces all trips
  of the vehicles it touches with their rebuilt trips, whose ids and boundaries may change when
  a late reading splits, joins or extends trips; other vehicles' trips stay as they are.

Both write a batch's data first and then record the batch as done in an append-only commit log
(one new file per batch, written under a temporary name and renamed into place). A job stopped at any point
therefore resumes with the first batch it has not recorded, and a batch that was being written
when the job stopped is written again in full, replacing the partial output, so nothing is lost
or doubled.

The trip store holds the vehicles' *minute rows* (see :mod:`odflow.operators.trips`): one row
per vehicle and minute of the period with the minute's ping count and first and last ping. A
vehicle has at most one row per minute of the period however many pings it sends, so merging
a batch never gathers a hot plate's raw pings in one task, and a vehicle's trips are rebuilt
from its minute rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.timefn import hour_start, ntz_literal
from odflow.operators import cleaning as CL
from odflow.operators import trips as T
from odflow.session import CommitLog, RoundTables, remove_path
from odflow.settings import GAP_MIN, PERIOD_END, PERIOD_START

BATCH = "batch"
READING_DATE = "reading_date"

# Batches of trips that are kept apart before they are written together.
COMPACT_AFTER = 24

_PING = "struct<ts: timestamp_ntz, sensor_id: string, lat: double, lon: double>"
STORE_SCHEMAS = {
    "minutes": f"vehicle_id string, _m bigint, _n bigint, _first {_PING}, _last {_PING}",
    "trips": f"{T.TRIPS_SCHEMA}, version int",
    "hour_counts": "hour_start timestamp_ntz, n_trips bigint",
}


def load_days(readings: DataFrame) -> list[dt.date]:
    """The calendar days on which readings landed, in order; one row per day reaches the driver."""
    return sorted(r.day for r in readings.select(F.to_date("loaded_at").alias("day")).where("day is not null").distinct().collect())


def in_load_order(readings: DataFrame, days: list[dt.date]) -> DataFrame:
    """The readings landed up to the last of ``days``, written once in the order they landed when there are several days.

    A table whose files each span many load days would be read in full for every day. Of the ordered copy, a
    day's scan skips all files but its own.
    """
    if len(days) < 2:
        return readings
    landed = readings.where(F.col("loaded_at") < _end_of(days[-1]))
    return RoundTables(readings.sparkSession, "landed").keep(landed.repartitionByRange("loaded_at").sortWithinPartitions("loaded_at"))


def _end_of(day: dt.date) -> Column:
    return ntz_literal(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00")


class IncrementalBronze:
    """Bronze appended in load-time batches, with the last load time taken recorded durably.

    Layout under ``root``: ``readings``, the typed layer of all batches partitioned by batch, whether rows
    are quarantined, and reading date; and ``_loaded``, a commit log with one entry per batch that holds the
    exact ``loaded_at`` up to which rows are in. The next batch starts right after that time, so
    readings that land later on the same day are taken by the next run.

    A batch is written with dynamic partition overwrite, which replaces only what an earlier,
    unrecorded attempt at the same batch left. Readers see only recorded batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/readings"
        self._log = CommitLog(spark, f"{self.root}/_loaded")

    def state(self) -> tuple[int, dt.datetime | None]:
        """(last recorded batch, latest load time in it); (-1, None) before the first batch."""
        last = self._log.latest()
        return (last[0], dt.datetime.fromisoformat(last[1])) if last else (-1, None)

    def unloaded(self, readings: DataFrame) -> DataFrame:
        """Readings that landed after the recorded load time.

        The bound is a plain comparison on ``loaded_at``, so it reaches the Parquet scan as a
        pushed filter and skips row groups of earlier batches.
        """
        done = self.state()[1]
        return readings if done is None else readings.where(F.col("loaded_at") > ntz_literal(done.isoformat()))

    def write_batch(self, readings: DataFrame, batch: int) -> None:
        """Type and write ``readings`` as a batch without recording it."""
        partitions = [BATCH, "quarantined", READING_DATE]
        layer = CL.typed_layer(readings.withColumn(BATCH, F.lit(batch)), carry=[BATCH]).sortWithinPartitions(*partitions)
        layer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(self.path)

    def append(self, readings: DataFrame, through: dt.date) -> bool:
        """Append what landed since the last batch and up to the end of ``through``; False when nothing did.

        The latest load time among these rows is fixed first, so rows that land while the batch is being
        written are left to the next one.
        """
        landed = self.unloaded(readings).where(F.col("loaded_at") < _end_of(through))
        latest = landed.agg(F.max("loaded_at")).first()[0]
        if latest is None:
            return False
        batch = self.state()[0] + 1
        self.write_batch(landed.where(F.col("loaded_at") <= ntz_literal(latest.isoformat())), batch)
        self._log.record(batch, latest.isoformat())
        return True

    def run(self, readings: DataFrame, max_batches: int | None = None) -> int:
        """Append day after day until all landed readings are in; return the number of batches.

        ``max_batches`` stops early, as a scheduler running one day at a time would.
        """
        days = load_days(self.unloaded(readings))[:max_batches]
        readings = in_load_order(self.unloaded(readings), days)
        return sum(self.append(readings, day) for day in days)

    def _recorded(self, batch: int | None = None) -> DataFrame:
        done = self.state()[0]
        schema = f"{CL.LAYER_SCHEMA}, {BATCH} int, quarantined boolean, {READING_DATE} date"
        if done < 0:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.where(F.col(BATCH) <= done) if batch is None else df.where(F.col(BATCH) == min(batch, done))

    def pings(self, batch: int | None = None) -> DataFrame:
        """Recorded bronze pings with their batch and reading date, of one batch or all."""
        return CL.bronze_rows(self._recorded(batch), [BATCH, READING_DATE])

    def table(self) -> DataFrame:
        """Bronze as the full cleaning run returns it: the bronze columns of all recorded batches."""
        return CL.bronze_rows(self._recorded())

    def quarantine(self) -> DataFrame:
        """Recorded readings that did not parse, with their batch."""
        return CL.quarantined_rows(self._recorded(), [BATCH])


class TripStore:
    """Trips of the period, kept equal to a full rebuild while pings arrive in batches.

    A batch only adds rows, in a folder ``v=<batch>`` of each table under ``root``:

    * ``minutes``: the minute rows of its own pings; those of one (vehicle, minute) add up;
    * ``trips``: the rebuilt trips of the vehicles it touches. A vehicle's current trips are those of
      its latest ``version``;
    * ``hour_counts``: by how much it changes the trip starts of each hour.

    What a batch writes thus follows its own size and not the store's. After ``COMPACT_AFTER`` batches the
    tables are written together once, as ``whole=<batch>``, so that readers never open many small files.

    ``_applied`` is a commit log with one entry per batch that lists the folders holding the tables after it.
    Batches carry increasing numbers (a bronze batch, or a streaming micro-batch id); a batch at or below
    the recorded one is skipped, which makes replaying it after a restart harmless. Folders that
    this object made are removed once they are written together.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_min: int = GAP_MIN,
        start: str = PERIOD_START,
        end: str = PERIOD_END,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap_min = int(gap_min)
        self.start = start
        self.end = end
        self._log = CommitLog(spark, f"{self.root}/_applied")
        self._made: set[str] = set()

    # -- state ------------------------------------------------------------------------------

    def state(self) -> tuple[int, list[str]]:
        """Last applied batch, and the folders that hold each table; (-1, []) before the first batch."""
        last = self._log.latest()
        return (last[0], last[1].split()) if last else (-1, [])

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], STORE_SCHEMAS[table])
        return self.spark.read.schema(STORE_SCHEMAS[table]).parquet(*[f"{self.root}/{table}/{part}" for part in parts])

    def _write(self, df: DataFrame, table: str, part: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/{part}")
        self._made.add(part)
        return self._read(table, [part])

    # -- reading ----------------------------------------------------------------------------

    def trips(self) -> DataFrame:
        """The current trips, columns as the full trip build returns them."""
        return _latest_trips(self._read("trips", self.state()[1])).select(*T.TRIP_COLUMNS)

    def hour_counts(self) -> DataFrame:
        """Trip starts per calendar hour of the current trips; hours without a start are absent."""
        return _summed_hours(self._read("hour_counts", self.state()[1]))

    # -- merging ----------------------------------------------------------------------------

    def apply(self, pings: DataFrame, batch: int) -> bool:
        """Merge a batch of bronze pings; False when the batch was applied before.

        ``pings`` has the bronze columns; rows outside the period or without a plate are
        ignored, as the full trip build ignores them.
        """
        applied, parts = self.state()
        if batch <= applied:
            return False
        period = T.trip_pings(pings, self.start, self.end)
        if period.isEmpty():
            # Nothing of the period landed: the tables stay as they are.
            self._log.record(batch, " ".join(parts))
            return True
        part = f"v={batch}"
        affected = self._write(T.minute_rows(period), "minutes", part).select("vehicle_id").distinct()
        minutes = T.merged_minutes(self._read("minutes", [*parts, part]).join(affected, "vehicle_id", "left_semi"))
        chain = T.minute_chain(minutes, [self.gap_min])
        rebuilt = self._write(T.trips_from_minutes(chain, f"_seq_{self.gap_min}").withColumn("version", F.lit(batch)), "trips", part)
        replaced = _latest_trips(self._read("trips", parts).join(affected, "vehicle_id", "left_semi"))
        change = _hour_delta(rebuilt, 1).unionByName(_hour_delta(replaced, -1))
        self._write(change.groupBy("hour_start").agg(F.sum("n_trips").alias("n_trips")).where("n_trips != 0"), "hour_counts", part)
        parts = [*parts, part]
        old = []
        if len(parts) > COMPACT_AFTER:
            old, parts = parts, [self._compact(parts, batch)]
        self._log.record(batch, " ".join(parts))
        for name in self._made.intersection(old):
            for table in STORE_SCHEMAS:
                remove_path(self.spark, f"{self.root}/{table}/{name}")
        self._made.difference_update(old)
        return True

    def _compact(self, parts: list[str], batch: int) -> str:
        """Write each table in one piece, without replaced trips."""
        whole = f"whole={batch}"
        for table, current in (("minutes", T.merged_minutes), ("trips", _latest_trips), ("hour_counts", _summed_hours)):
            self._write(current(self._read(table, parts)), table, whole)
        return whole


def _latest_trips(trips: DataFrame) -> DataFrame:
    """The trips of each vehicle's latest version."""
    return trips.join(trips.groupBy("vehicle_id").agg(F.max("version").alias("version")), ["vehicle_id", "version"])


def _summed_hours(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hour_start").agg(F.sum("n_trips").cast("long").alias("n_trips")).where("n_trips > 0")


def _hour_delta(trips: DataFrame, sign: int) -> DataFrame:
    return trips.groupBy(hour_start(F.col("start_ts")).alias("hour_start")).agg(
        (F.count(F.lit(1)) * F.lit(sign)).cast("long").alias("n_trips")
    )


def upsert_late_trips(
    spark: SparkSession,
    readings: DataFrame,
    bronze_root: str,
    trips_root: str,
    max_batches: int | None = None,
    gap_min: int = GAP_MIN,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> TripStore:
    """Land readings day by day into bronze and merge each batch's pings into the stored trips.

    Batches that an earlier run recorded in bronze but did not merge come first; then each day with new
    readings is appended to bronze and merged. ``max_batches`` limits how many batches this call
    merges. Returns the store; its trips equal a full trip build over bronze of every merged batch.
    """
    bronze = IncrementalBronze(spark, bronze_root)
    store = TripStore(spark, trips_root, gap_min, start, end)

    def merge(batch: int) -> None:
        # The reading-date predicate prunes bronze partitions outside the period, so a batch that
        # brought nothing of the period scans no files at all.
        landed = T.filter_period(bronze.pings(batch), start, end, date_col=READING_DATE)
        store.apply(landed.select(*CL.BRONZE_COLUMNS), batch)

    waiting = list(range(store.state()[0] + 1, bronze.state()[0] + 1))[:max_batches]
    for batch in waiting:
        merge(batch)
    rest = None if max_batches is None else max_batches - len(waiting)
    days = load_days(bronze.unloaded(readings))[:rest]
    readings = in_load_order(bronze.unloaded(readings), days)
    for day in days:
        if bronze.append(readings, day):
            merge(bronze.state()[0])
    return store
