"""Approximate figures within their error bounds; feed parsing, conversion and sampling round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflow.operators import cleaning as CL
from odflow.operators import trips as T
from odflow.plans import jobs
from odflow.plans import layers as L
from odflow.session import fresh_dir
from odflow.functions.parsing import parse_coordinate, parse_day_first_time
from odflow.sources.landing import RAW_READINGS_SCHEMA
from odflow.sources.feed import parse_feed_lines, read_delimited_files


def test_approx_entity_counts_close_to_exact(spark, sf_small):
    approx = jobs.approx_entity_counts_job(spark, sf_small).first().asDict()
    exact = jobs.entity_counts_job(spark, sf_small).first().asDict()
    for key, value in exact.items():
        if key in approx and key.startswith("n_"):
            assert abs(approx[key] - value) <= max(2, 0.05 * value), key


def _rank_ok(values: np.ndarray, got: float, p: float, tol: float) -> bool:
    lo = np.searchsorted(values, got, side="left") / len(values)
    hi = np.searchsorted(values, got, side="right") / len(values)
    return lo - tol <= p <= hi + tol


def test_approx_speed_quantiles_within_rank_error(spark, sf_small):
    row = jobs.approx_speed_quantiles_job(spark, sf_small).first()
    speeds = spark.read.parquet(f"{sf_small}/pings.parquet").where("speed IS NOT NULL").toPandas()["speed"]
    values = np.sort(speeds.to_numpy())
    assert row["n_values"] == len(values)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
        assert _rank_ok(values, row[name], p, 0.001), name


def test_approx_trip_duration_quantiles_within_rank_error(spark, sf_small):
    row = jobs.approx_trip_duration_quantiles_job(spark, sf_small).first()
    trips = T.build_trips(spark.read.parquet(f"{sf_small}/pings.parquet")).toPandas()
    values = np.sort(trips["duration_min"].to_numpy())
    assert row["n_trips"] == len(values)
    assert _rank_ok(values, row["p50_duration_min"], 0.5, 0.001)
    assert _rank_ok(values, row["p95_duration_min"], 0.95, 0.001)


def test_feed_lines_split_into_rows_quarantine_and_headers(spark):
    header = "sensor_serial;address;direction;traffic_time;latitude;longitude;plate;speed;speed_limit"
    # Made-up delivered lines, including malformed ones.
    texts = [
        header,
        'S1;"Rua A; km 2";N/S;01/01/2026 08:00:00;-19,9;-43.9;ABC1234;60;80',
        "S2;Rua B;S/N;01/01/2026 08:05:00;-19.8;-43.8;;;",
        "S3;too;few;fields",
        "S4;Rua C;N/S;01/01/2026 08:06:00;-19.8;-43.8;XYZ;fast;80",
        'S5;"bad "quote;N/S;01/01/2026 08:06:00;-19.8;-43.8;XYZ;50;80',
        "",
        header,
        'S6;Rua 5" A;N/S;01/01/2026 08:06:00;-19.8;-43.8;XYZ;50;80',
        f'S7;"{"x;" * 50_000}{chr(34) * 20_000}";N/S;01/01/2026 08:06:00;-19.8;-43.8;XYZ;50;80',
        'S8;Rua D;N/S;01/01/2026 08:06:00;-19.8;-43.8;XYZ;50;"80',
        ";" * 30_000,
        'S9;"' + ";" * 30_000,
        f'S10;"{";" * 100_000}";N/S;01/01/2026 08:06:00;-19.8;-43.8;"a""b";50;80',
    ]
    lines = spark.createDataFrame(
        [("f1.csv", i, t.encode("latin-1")) for i, t in enumerate(texts)], "file_name string, line_no long, line binary"
    )
    rows, quarantine, skipped = parse_feed_lines(lines)
    got = {r.sensor_serial: r for r in rows.collect()}
    assert set(got) == {"S1", "S2", "S6", "S7", "S10"}
    assert got["S10"].address == ";" * 100_000 and got["S10"].plate == 'a"b'
    assert got["S6"].address == 'Rua 5" A' and len(got["S7"].address) == 110_000
    assert got["S1"].address == "Rua A; km 2" and got["S1"].speed == 60.0
    assert got["S2"].plate is None and got["S2"].speed is None
    assert {r.line_no for r in quarantine.collect()} == {3, 4, 5, 10, 11, 12}
    assert skipped.count() == 3


def test_csv_to_parquet_writes_once(spark, sf_tiny):
    lines = spark.read.parquet(f"{sf_tiny}/feed_lines.parquet")
    target = f"{fresh_dir(spark, 'test-raw')}/readings"
    first = L.csv_to_parquet(spark, lines, target).first()
    second = L.csv_to_parquet(spark, lines, target).first()
    assert first["written"] and not second["written"]
    assert first["n_rows"] == second["n_rows"] == parse_feed_lines(lines)[0].count()
    assert jobs.csv_to_parquet_job(spark, sf_tiny).first()["written"]


def test_delivered_files_are_read_as_lines(spark, tmp_path):
    # Made-up file with a repeated header and accents.
    text = "h1;h2\nRua É;1\r\nh1;h2\n"
    (tmp_path / "a.csv").write_bytes(text.encode("latin-1"))
    lines = read_delimited_files(spark, str(tmp_path))
    assert [(r.file_name, r.line_no, bytes(r.line)) for r in lines.orderBy("line_no").collect()] == [
        ("a.csv", 0, b"h1;h2"), ("a.csv", 1, "Rua É;1".encode("latin-1")), ("a.csv", 2, b"h1;h2"), ("a.csv", 3, b"")
    ]
    rows, quarantine, skipped = parse_feed_lines(lines, ["h1", "h2"], ["h2"])
    assert [tuple(r) for r in rows.collect()] == [("Rua É", 1.0)] and quarantine.count() == 0 and skipped.count() == 3


def test_dev_sample_after_a_stopped_write(spark, sf_tiny):
    readings = spark.read.parquet(f"{sf_tiny}/readings.parquet")
    target = f"{fresh_dir(spark, 'test-sample')}/pings"
    with pytest.raises(Exception, match="stopped midway"):
        L.dev_sample(readings.withColumn("speed", F.when(F.col("speed") > 50, F.raise_error(F.lit("stopped midway")).cast("double"))), target, 0.5, "plate")
    sample = L.dev_sample(readings, target, 0.5, "plate")
    assert 0 < sample.count() < readings.count()
    assert L.dev_sample(readings.limit(0), target, 0.5, "plate").count() == sample.count()


def test_dev_sample_keeps_whole_histories_and_repeats(spark, sf_small):
    pings = spark.read.parquet(f"{sf_small}/pings.parquet")
    a = CL.sample_vehicles(pings, 0.01)
    b = CL.sample_vehicles(pings, 0.01)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    chosen = a.select("vehicle_id").distinct()
    assert pings.join(chosen, "vehicle_id").count() == a.count()
    n_vehicles = pings.select("vehicle_id").distinct().count()
    assert 0 < chosen.count() <= max(10, 0.05 * n_vehicles)


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_dev_sample_edges(spark, sf_tiny, fraction):
    pings = spark.read.parquet(f"{sf_tiny}/pings.parquet")
    n = CL.sample_vehicles(pings, fraction).count()
    assert n == (0 if fraction == 0.0 else pings.where("vehicle_id IS NOT NULL").count())


def test_quantiles_equal_numpy(spark, sf_small):
    from odflow.operators.distributions import exact_quantiles

    pings = spark.read.parquet(f"{sf_small}/pings.parquet")
    cols, probs = ["lat", "lon", "speed", "speed_limit"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.column_name, r.p): r.value for r in exact_quantiles(pings, cols, probs).collect()}
    frame = pings.select(*cols).toPandas()
    assert len(got) == len(cols) * len(probs)
    for (col, p), value in got.items():
        assert value == pytest.approx(np.quantile(frame[col].dropna(), p), rel=1e-12, abs=1e-12), (col, p)


def test_times_and_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("01/01/2026 08:00:00", "1.5"), ("01/01/2026 08:00:00\n", "1.5\n")], "t string, x string")
    got = rows.select(parse_day_first_time(F.col("t")), parse_coordinate(F.col("x"))).collect()
    assert None not in got[0] and tuple(got[1]) == (None, None)


def test_bronze_reads_back_when_every_row_is_quarantined(spark):
    readings = spark.createDataFrame([("S1", None, None, "never", "1", "1", "A", 1.0, 1.0, None)], RAW_READINGS_SCHEMA)
    out = fresh_dir(spark, "test-quarantined")
    L.write_bronze(readings, out)
    assert L.read_bronze(spark, out).count() == 0
    assert [(r.sensor_serial, r.traffic_time, r.latitude, r.plate, r.reason) for r in L.read_quarantine(spark, out).collect()] == [
        ("S1", "never", "1", "A", "traffic_time is not a day-first date-time")
    ]
    L.write_bronze(readings.limit(0), f"{out}-empty")
    assert L.read_bronze(spark, f"{out}-empty").count() == L.read_quarantine(spark, f"{out}-empty").count() == 0


def test_audit_writes_its_null_profile_and_sample(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    out = fresh_dir(spark, "test-audit")
    figures = L.readings_audit(spark, readings, out).first()
    profile = {r.column_name: r.n_null for r in spark.read.parquet(f"{out}/null_profile").collect()}
    assert profile == {c: readings.where(F.col(c).isNull()).count() for c in readings.columns}
    assert figures.n_null_cells == sum(profile.values()) > 0
    stored = spark.read.parquet(f"{out}/dev_sample")
    # A second audit keeps the sample that is there.
    L.readings_audit(spark, readings.limit(0), out)
    assert sorted(map(str, stored.collect())) == sorted(map(str, CL.sample_vehicles(readings, 0.01, "plate").collect()))


def test_large_delivered_files_are_read_in_splits(spark, tmp_path):
    want = []
    for name, n, end in (("a.csv", 5000, b"\r\n"), ("b +c%20.csv", 3000, b"")):
        lines = [f"{i};\xe9{'x' * (i % 50)}".encode("latin-1") if i % 7 else b"" for i in range(1, n)]
        (tmp_path / name).write_bytes(b"\r\n".join(lines) + end)
        want += [(name, i, x) for i, x in enumerate(lines + [b""] * bool(end))]
    (tmp_path / "empty.csv").write_bytes(b"")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    # Stands for the size above which a file cannot be one row.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "50000")
    try:
        got = read_delimited_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted((r.file_name, r.line_no, bytes(r.line)) for r in got) == sorted(want)
