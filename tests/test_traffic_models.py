"""Paths, flow models, vehicle sketches and volume levels against brute force on small data."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from odflow.operators.flow_models import balanced_matrix, expected_flows
from odflow.operators.paths import fastest_paths
from odflow.operators.volume_shifts import split_levels, volume_shifts
from odflow.operators.zones import MATRIX_KEYS
from odflow.plans import jobs
from odflow.sqlref import reference_sql
from tests.conftest import data_root
from tests.oracle import duck_result


def test_fastest_paths_equal_search_of_all_nodes(spark):
    rng = np.random.default_rng(3)
    names = [f"S{i:02d}" for i in range(14)]
    links = {(a, b): float(rng.integers(0, 12)) / 2 for a in names[:12] for b in names[:12] if a != b and rng.random() < 0.17}
    links[("S12", "S13")] = 4.0
    best = {pair: (s, 1) for pair, s in links.items()}
    for k, a, b in itertools.product(names, repeat=3):
        if a != b and (a, k) in best and (k, b) in best:
            through = tuple(x + y for x, y in zip(best[a, k], best[k, b]))
            best[a, b] = min(best.get((a, b), through), through)
    table = spark.createDataFrame([(a, b, s) for (a, b), s in links.items()], "from_sensor string, to_sensor string, seconds double")
    found = {(r.from_sensor, r.to_sensor): (r.fastest_s, r.n_links, r.direct_s) for r in fastest_paths(table).collect()}
    assert found == {pair: (*path, links.get(pair)) for pair, path in best.items()}
    assert fastest_paths(table.limit(0)).count() == 0


def scaled(pattern: np.ndarray, departures: np.ndarray, arrivals: np.ndarray, rounds: int) -> np.ndarray:
    est = pattern[departures > 0][:, arrivals > 0].astype(float)
    for _ in range(rounds):
        est *= (departures[departures > 0] / est.sum(1))[:, None]
        est *= arrivals[arrivals > 0] / est.sum(0)
    return est


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_balanced_matrix_equals_long_scaling(spark, size):
    rows = jobs.balanced_od_matrix_job(spark, f"{data_root()}/{size}").toPandas()
    rows["o"], rows["d"] = (rows[list(side)].astype(str).agg("|".join, axis=1) for side in (MATRIX_KEYS[:3], MATRIX_KEYS[3:]))
    pattern = rows.groupby(["o", "d"])["n_trips"].sum().unstack(fill_value=0)
    for _, week in rows.groupby("week_start"):
        counted = week.pivot(index="o", columns="d", values="n_trips").reindex_like(pattern).fillna(0).to_numpy()
        want = scaled(pattern.to_numpy(), counted.sum(1), counted.sum(0), 20_000)
        est = week.pivot(index="o", columns="d", values="est_trips").reindex_like(pattern).fillna(0).to_numpy()
        est = est[counted.sum(1) > 0][:, counted.sum(0) > 0]
        assert np.all(np.abs(est - want) <= np.maximum(0.01 * want, 0.01))
        assert math.isclose(est.sum(), counted.sum(), rel_tol=1e-4)


def test_balanced_matrix_without_factors(spark):
    # The second week has no trips from A to B, which the pattern has: no factors lead there, only their limit.
    zone = {"A": ("A", 0.0, 0.0), "B": ("B", 1.0, 1.0)}
    cells = [("2026-01-01", "A", "A", 5), ("2026-01-01", "A", "B", 5), ("2026-01-01", "B", "B", 5), ("2026-01-08", "A", "A", 3), ("2026-01-08", "B", "B", 4)]
    schema = "week_start string, origin_zone string, origin_lat double, origin_lon double, dest_zone string, dest_lat double, dest_lon double, n_trips long"
    found = balanced_matrix(spark.createDataFrame([(w, *zone[o], *zone[d], n) for w, o, d, n in cells], schema)).collect()
    est = {(r.origin_zone, r.dest_zone): r.est_trips for r in found if r.week_start == "2026-01-08"}
    assert est["A", "A"] == pytest.approx(3) and est["B", "B"] == pytest.approx(4) and est["A", "B"] == 0


def test_expected_flows_maximise_the_likelihood(spark, sf_small):
    rows = jobs.expected_flows_job(spark, sf_small).toPandas()
    ends = [rows.groupby(list(keys))["n_trips"].transform("sum") for keys in (MATRIX_KEYS[:3], MATRIX_KEYS[3:])]
    assert (rows["distance_km"] > 0).all() and min(map(min, ends)) > 0
    # At the maximum the misses are orthogonal to every term of the model.
    misses = rows["n_trips"] - rows["expected_trips"]
    for term in (1.0, *map(np.log, ends), np.log(rows["distance_km"])):
        assert abs((misses * term).sum()) < 1e-6 * (rows["n_trips"] * abs(term)).sum()


def test_expected_flows_of_far_apart_regions(spark):
    # Busy flows within each region and none between them: most pairs have no trip.
    rng = np.random.default_rng(7)
    zones = [[(f"{region}-{k}", region * 0.6 + rng.uniform(0, 0.3), rng.uniform(0, 0.3)) for k in range(5)] for region in range(12)]
    flows = [(*o, *d, int(rng.lognormal(5, 3)) + 1) for region in zones for o, d in itertools.permutations(region, 2)]
    schema = "origin_zone string, origin_lat double, origin_lon double, dest_zone string, dest_lat double, dest_lon double, n_trips long"
    rows = expected_flows(spark.createDataFrame(flows, schema)).toPandas()
    assert len(rows) == 60 * 59 and rows["n_trips"].sum() == sum(f[-1] for f in flows)
    assert rows["expected_trips"].sum() == pytest.approx(rows["n_trips"].sum(), rel=1e-9)


def test_vehicles_in_any_range_within_error(spark, sf_small):
    found = jobs.vehicles_in_any_range_job(spark, sf_small).toPandas()
    exact = duck_result(sf_small, reference_sql("vehicles_in_any_range"))
    exact[["from_date", "to_date"]] = exact[["from_date", "to_date"]].apply(lambda c: c.dt.date)
    both = found.merge(exact, on=["from_date", "to_date"], how="outer")
    assert len(both) == len(found) == len(exact)
    assert ((both["n_vehicles"] - both["exact"]).abs() <= np.maximum(1, 0.05 * both["exact"])).all()


def levels_of_all_splits(volumes, min_dates):
    n, splits = len(volumes), []
    for k in range(n // min_dates):
        for cuts in itertools.combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            parts = [np.array(volumes[i:j], float) for i, j in zip(bounds, bounds[1:])]
            if k and min(map(len, parts)) < min_dates:
                continue
            r = sum(((p - p.mean()) ** 2).sum() for p in parts)
            splits.append((n * math.log(r / n) + 2 * k * math.log(n) if r > 1e-9 else -math.inf, k, bounds[:-1]))
    least = min(s[0] for s in splits)
    return min((k, starts) for value, k, starts in splits if value <= least + 1e-9)[1]


def test_levels_equal_best_of_all_splits():
    rng = np.random.default_rng(5)
    for _ in range(150):
        volumes = np.repeat(rng.integers(0, 9, 4), rng.integers(1, 5, 4)) + rng.integers(0, rng.integers(1, 4), 1)
        volumes = (volumes + rng.integers(0, rng.integers(1, 4), len(volumes))).tolist()
        assert split_levels(volumes, 3) == (levels_of_all_splits(volumes, 3) if len(volumes) >= 3 else [0])


def test_volume_shift_of_a_sensor(spark):
    days = [(f"2026-01-{d:02d} 08:00:00", 1 if d < 11 else 3) for d in range(1, 26)]
    rows = [("S1", ts) for ts, n in days for _ in range(n)] + [("S2", "2026-01-03 01:00:00")]
    pings = spark.createDataFrame(rows, "sensor_id string, ts string").selectExpr("sensor_id", "CAST(ts AS TIMESTAMP_NTZ) AS ts")
    found = [(r.sensor_id, str(r.from_date), str(r.to_date), r.mean_pings, r.change_pct) for r in volume_shifts(pings).orderBy("sensor_id", "from_date").collect()]
    assert found == [("S1", "2026-01-01", "2026-01-10", 1.0, None), ("S1", "2026-01-11", "2026-01-25", 3.0, 200.0), ("S2", "2026-01-03", "2026-01-03", 1.0, None)]
