"""Weekly matrices against full rebuilds, the radius study, and moves between sensors."""

from __future__ import annotations

import datetime as dt

import pytest

from odflow.operators import moves as M
from odflow.operators import profiling as P
from odflow.operators import trips as T
from odflow.plans import jobs
from odflow.plans.weekly import WeeklyMatrix
from odflow.session import fresh_dir
from odflow.sources.landing import RAW_READINGS_SCHEMA
from odflow.sources.tables import read_table
from odflow.sqlref import reference_sql
from tests.oracle import assert_same, normalized_rows
from tests.test_incremental import ROWS

PINGS = "vehicle_id string, ts timestamp_ntz, sensor_id string, lat double, lon double"


def test_weekly_matrix_equals_a_rebuild_after_every_stop(spark, tmp_path):
    # Made-up readings; the later ones join and add trips of earlier weeks.
    readings = spark.createDataFrame(ROWS, RAW_READINGS_SCHEMA)
    root = fresh_dir(spark, "test-weekly")
    assert WeeklyMatrix(spark, root).run(readings.where("loaded_at < '2026-01-02'")) == 1
    stopped = WeeklyMatrix(spark, root)
    # Stop after bronze has the next batch, before the other tables do.
    assert stopped.bronze.append(readings, dt.date(2026, 1, 7))
    resumed = WeeklyMatrix(spark, root)
    assert resumed.run(readings) == 2 and resumed.run(readings) == 0
    readings.write.parquet(f"{tmp_path}/readings.parquet")
    matrix = resumed.matrix().select("week_start", "origin_zone", "origin_lat", "origin_lon", "dest_zone", "dest_lat", "dest_lon", "n_trips", "avg_duration_min")
    assert_same(matrix, str(tmp_path), reference_sql("weekly_od_refresh"))
    trips = resumed.trips()
    assert normalized_rows(trips.toPandas()) == normalized_rows(T.weekly_trips(resumed.bronze.table()).select(*trips.columns).toPandas())
    assert {str(r.week_start) for r in trips.select("week_start").distinct().collect()} == {"2025-12-25", "2026-01-01", "2026-01-08"}


def test_weeks_are_cut_again_from_minute_rows_that_move_once(spark):
    # Made-up readings, taken in two batches that both have some of the first week.
    readings = spark.createDataFrame(ROWS, RAW_READINGS_SCHEMA).where("loaded_at < '2026-01-08'")
    store = WeeklyMatrix(spark, fresh_dir(spark, "test-minutes"))
    assert store.run(readings.where("loaded_at < '2026-01-03'")) == 1 and store.run(readings) == 1
    minutes = store._minutes([dt.date(2026, 1, 1)], 1)
    pings = store.bronze.table().where("vehicle_id is not null")
    assert normalized_rows(minutes.toPandas()) == normalized_rows(T.weekly_minutes(pings).where("week_start = '2026-01-01'").select(*minutes.columns).toPandas())
    plan = T.trips_by_week(minutes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_weekly_trips_of_the_first_week_are_those_of_the_period(spark, sf_tiny):
    pings = read_table(spark, sf_tiny, "pings")
    week = T.weekly_trips(pings).where("week_start = '2026-01-01'").select(*T.TRIP_COLUMNS)
    assert normalized_rows(week.toPandas()) == normalized_rows(T.build_trips(pings).toPandas())


def test_radius_study(spark, sf_tiny):
    rows = sorted(jobs.radius_sensitivity_job(spark, sf_tiny).collect())
    assert [r.radius_m for r in rows] == [500, 1000, 2000, 3000, 5000]
    assert all(a.n_noise >= b.n_noise and a.largest_zone <= b.largest_zone for a, b in zip(rows, rows[1:]))
    usual = rows[2]
    summary, score = jobs.cluster_summary_job(spark, sf_tiny).first(), jobs.silhouette_job(spark, sf_tiny).first()
    assert (usual.n_zones, usual.n_noise) == (summary.n_zones, summary.n_noise)
    assert usual.silhouette == pytest.approx(score.silhouette)
    matrix = jobs.zone_od_matrix_job(spark, sf_tiny).toPandas()
    between = matrix[matrix.origin_zone != matrix.dest_zone].n_trips.sum()
    assert usual.pct_inter_zone == pytest.approx(100 * between / matrix.n_trips.sum())


def test_impossible_moves(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 7, 59, 50) + dt.timedelta(seconds=s)
    # Made-up plates. One degree of latitude is 111 km.
    rows = [
        ("far", at(0), "A", -19.0, -43.0), ("far", at(0), "A", -19.0, -43.0), ("far", at(20), "B", -18.0, -43.0), ("far", at(21), "B", -18.0, -43.0), ("far", at(3021), "C", -18.0, -43.0),
        ("near", at(0), "A", -19.0, -43.0), ("near", at(0), "B", -19.0001, -43.0), ("near", at(1800), "C", -18.5, -43.0),
        ("lost", at(0), "A", None, None), ("lost", at(1), "B", -10.0, -43.0), ("lost", at(2), "C", float("nan"), -43.0),
        (None, at(0), "A", -19.0, -43.0), (None, at(1), "B", -10.0, -43.0),
    ]
    pings = spark.createDataFrame(rows, PINGS)
    assert [tuple(r) for r in M.implausible_plates(pings).collect()] == [("far", 5, 2, 1, 50.0)]
    times = {(r.from_sensor, r.to_sensor, r.hour): (r.n_passages, r.median_s, r.link_median_s, r.delay_ratio) for r in M.corridor_travel_times(pings).collect()}
    assert times == {("A", "B", 7): (2, 0.5, 0.5, 1.0), ("B", "C", 7): (2, 900.5, 900.5, 1.0)}
    assert M.implausible_plates(pings.limit(0)).count() == 0


def test_roles_are_found_by_name(spark):
    columns = ["NSerie", "Data_Hora", "Latitude", "LNG", "Hash", "hash_code", "time"]
    assert P.column_roles(columns) == {"time": "Data_Hora", "lat": "Latitude", "lon": "LNG", "vehicle": "Hash", "sensor": "NSerie"}
    assert P.column_roles(["x"], {"time": "x"})["time"] == "x"
    with pytest.raises(ValueError):
        P.column_roles(["x"], {"time": "y"})
    # Without a longitude there are no bounds, but still counts.
    row = P.audit_by_column_role(spark.createDataFrame([("a", "1,5"), ("b", None)], "placa string, lat string"), "t").first()
    assert (row.n_rows, row.n_vehicles, row.n_sensors, row.min_lat, row.lon_column) == (2, 2, 0, None, None)
