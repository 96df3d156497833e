"""Incremental bronze and late-reading trip merges against full rebuilds, with stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from odflow.operators import cleaning as CL
from odflow.operators import temporal as TM
from odflow.operators import trips as T
from odflow.plans import incremental as INC
from odflow.plans import jobs
from odflow.session import fresh_dir
from odflow.sources.landing import RAW_READINGS_SCHEMA
from tests.oracle import normalized_rows


def _same(a, b):
    ga, gb = normalized_rows(a.toPandas()), normalized_rows(b.toPandas())
    assert ga == gb


def _row(sensor, time, lat, lon, plate, loaded, direction="N/S"):
    return (sensor, "Made-up road", direction, time, lat, lon, plate, 60.0, 80.0, dt.datetime.fromisoformat(loaded))


# Made-up readings. Plate AAA gets late readings: one that joins its first two trips and one,
# days later, that adds an earlier trip and renumbers the others. BBB is never touched again.
ROWS = [
    _row("S1", "01/01/2026 08:00:00", "-19.90", "-43.90", "AAA", "2026-01-01 09:00"),
    _row("S2", "01/01/2026 08:10:30", "-19,91", "-43,91", "AAA", "2026-01-01 09:00"),
    _row("S3", "01/01/2026 09:30:00", "-19.92", "-43.92", "AAA", "2026-01-01 10:00"),
    _row("S1", "02/01/2026 07:00:00", "-19.90", "-43.90", "BBB", "2026-01-02 08:00"),
    _row("S2", "02/01/2026 07:20:00", "-19.91", "-43.91", "BBB", "2026-01-02 08:00"),
    _row("S2", "02/01/2026 07:20:00", "-19.91", "-43.91", "BBB", "2026-01-02 08:00"),
    _row("S9", "not a time", "-19.90", "-43.90", "CCC", "2026-01-02 08:00"),
    _row("S9", "02/01/2026 07:00:00", "abc", "-43.90", "CCC", "2026-01-02 08:00"),
    _row("S4", "02/01/2026 11:00:00", "-19.93", "-43.93", None, "2026-01-02 12:00"),
    _row("S4", "01/01/2026 08:50:00", "-19.93", "-43.93", "AAA", "2026-01-03 06:00"),
    _row("S5", "31/12/2025 23:50:00", "-19.94", "-43.94", "AAA", "2026-01-04 06:00"),
    _row("S5", "01/01/2026 05:00:00", "-19.94", "-43.94", "AAA", "2026-01-04 06:00"),
    _row("S2", "02/01/2026 07:20:00", "-19.91", "-43.91", "BBB", "2026-01-05 08:00"),
    _row("S6", "09/01/2026 10:00:00", "-19.95", "-43.95", "AAA", "2026-01-09 11:00"),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, RAW_READINGS_SCHEMA)


def test_load_days_are_days_with_readings(readings):
    assert INC.load_days(readings) == [dt.date(2026, 1, d) for d in (1, 2, 3, 4, 5, 9)]


def test_bronze_survives_stop_and_partial_batch(spark, readings):
    bronze = INC.IncrementalBronze(spark, fresh_dir(spark, "test-bronze"))
    assert bronze.run(readings, max_batches=2) == 2
    assert bronze.state() == (1, dt.datetime(2026, 1, 2, 12))
    # A job that wrote day 3 and stopped before recording it: the rows stay invisible ...
    bronze.write_batch(bronze.unloaded(readings).where("loaded_at < timestamp_ntz'2026-01-04'"), 2)
    assert bronze.table().count() == 7
    # ... and the restart writes the day again instead of doubling it.
    bronze.run(readings)
    assert not bronze.append(readings, dt.date(2026, 1, 5))
    _same(bronze.table(), CL.clean_readings(readings)[0])
    assert bronze.quarantine().count() == 2


def test_readings_that_land_later_the_same_day_are_taken(spark, readings):
    root = fresh_dir(spark, "test-same-day")
    morning = readings.where("loaded_at <= timestamp_ntz'2026-01-01 09:00:00'")
    noon = readings.where("loaded_at <= timestamp_ntz'2026-01-02 08:00:00'")
    bronze = INC.IncrementalBronze(spark, f"{root}/bronze")
    INC.upsert_late_trips(spark, morning, bronze.root, f"{root}/trips")
    # This run stops after bronze took the next batch and before the trips did.
    bronze.run(noon, max_batches=1)
    for landed in (noon, readings):
        store = INC.upsert_late_trips(spark, landed, bronze.root, f"{root}/trips")
        _same(bronze.table(), CL.clean_readings(landed)[0])
        _same(store.trips(), T.build_trips(CL.clean_readings(landed)[0]))


def test_trip_merges_equal_full_rebuild_after_every_batch(spark, readings):
    root = fresh_dir(spark, "test-upsert")
    bronze_root, trips_root = f"{root}/bronze", f"{root}/trips"
    for day in INC.load_days(readings):
        store = INC.upsert_late_trips(spark, readings, bronze_root, trips_root, max_batches=1)
        landed = readings.where(readings.loaded_at < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        want = T.build_trips(CL.clean_readings(landed)[0])
        _same(store.trips(), want)
        _same(store.hour_counts(), TM.trips_by_hour(want))
    ids = {r.trip_id for r in store.trips().collect()}
    assert ids == {"AAA_1", "AAA_2", "BBB_1"}


def test_replayed_batch_changes_nothing(spark, readings):
    store = INC.TripStore(spark, fresh_dir(spark, "test-store"))
    pings = CL.clean_readings(readings)[0]
    assert store.apply(pings, 7)
    assert not store.apply(pings, 7)
    assert not store.apply(pings, 3)
    _same(store.trips(), T.build_trips(pings))


def test_incremental_jobs_equal_full_runs_on_smallest_tables(spark, sf_tiny):
    readings = spark.read.parquet(f"{sf_tiny}/readings.parquet")
    bronze = CL.clean_readings(readings)[0]
    _same(jobs.trips_upsert_late_job(spark, sf_tiny), T.build_trips(bronze))


def test_incremental_bronze_equals_cleaning_on_odd_tables(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    _same(jobs.incremental_bronze_job(spark, odd_dir), CL.clean_readings(readings)[0])


def test_commit_log_is_append_only(spark):
    from odflow.session import CommitLog, write_new_text

    root = fresh_dir(spark, "test-log")
    log = CommitLog(spark, root)
    assert log.latest() is None
    log.record(5, "five")
    log.record(3, "three")
    # A temporary file left by a write that stopped before its rename is not a commit.
    write_new_text(spark, f"{root}/000000000009.abc.tmp", "partial")
    assert log.latest() == (5, "five")
    log.record(5, "again")
    assert log.latest() == (5, "five")
    log.record(12, "twelve")
    assert log.latest() == (12, "twelve")


def test_trip_store_writes_what_a_batch_touches(spark, monkeypatch):
    monkeypatch.setattr(INC, "COMPACT_AFTER", 2)
    root = fresh_dir(spark, "test-appends")
    store = INC.TripStore(spark, root)
    # Made-up pings: plate P0 in the first batch with nine others, then alone.
    ping = lambda plate, minute: ("S1" if minute % 2 else "S2", "x", "N/S", dt.datetime(2026, 1, 1, 8, minute), -19.0, -43.0, plate, 50.0, 60.0)
    batches = [[ping(f"P{i}", m) for i in range(10) for m in (1, 2)], [ping("P0", 10)], [ping("P0", 5)], [ping("P1", 20)]]
    frames = [spark.createDataFrame(rows, CL.BRONZE_SCHEMA) for rows in batches]
    seen = frames[0].limit(0)
    for batch, frame in enumerate(frames):
        assert store.apply(frame, batch) and not store.apply(frame, batch)
        seen = seen.unionByName(frame)
        _same(store.trips(), T.build_trips(seen))
        _same(store.hour_counts(), TM.trips_by_hour(T.build_trips(seen)))
        if batch == 1:
            assert [r.vehicle_id for r in spark.read.parquet(f"{root}/trips/v=1").collect()] == ["P0"]
            assert spark.read.parquet(f"{root}/minutes/v=1").count() == 1
    assert store.state() == (3, ["whole=2", "v=3"])


def test_days_are_taken_from_files_in_load_order(spark):
    readings = spark.createDataFrame(ROWS * 20, RAW_READINGS_SCHEMA).repartition(6)
    ordered = INC.in_load_order(readings, INC.load_days(readings))
    _same(ordered, readings)
    files = ordered.groupBy(F.input_file_name()).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).orderBy("first").collect()
    assert all(a["last"] < b["first"] for a, b in zip(files, files[1:]))
    # A single day needs no copy.
    assert INC.in_load_order(readings, [dt.date(2026, 1, 1)]) is readings
