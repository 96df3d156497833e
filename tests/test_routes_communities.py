"""Shared routes against a search of every sequence, and traffic communities against every single change."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np

from odflow.operators.communities import traffic_communities
from odflow.operators.routes import frequent_routes
from odflow.operators.trips import all_trips, trip_passages
from odflow.operators.zones import sensor_pair_counts
from odflow.plans import jobs
from odflow.session import RoundTables

PASSAGES = "vehicle_id string, trip_seq long, ts timestamp_ntz, sensor_id string"


def follows(path: list[str], route: tuple[str, ...]) -> bool:
    rest = iter(path)
    return all(sensor in rest for sensor in route)


def shared_routes(rows, min_vehicles: int, min_pct: float) -> dict:
    """Every sequence of every path, looked for in all paths; the vehicles with the longest paths cannot share one alone."""
    paths = defaultdict(list)
    for vehicle, trip, _, sensor in sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3])):
        if not paths[vehicle, trip] or paths[vehicle, trip][-1] != sensor:
            paths[vehicle, trip].append(sensor)
    longest = {v: max(len(path) for (w, _), path in paths.items() if w == v) for v in {v for v, _ in paths}}
    wide = set(sorted(longest, key=longest.get)[1 - min_vehicles:])
    routes = {
        seq
        for (vehicle, _), path in paths.items() if vehicle not in wide
        for n in range(3, len(path) + 1)
        for seq in itertools.combinations(path, n)
        if all(a != b for a, b in zip(seq, seq[1:]))
    }
    passed = {s: len({v for (v, _), path in paths.items() if s in path}) for s in {r[3] for r in rows}}
    long_paths = [(v, path) for (v, _), path in paths.items() if len(path) >= 3]
    counts = {route: len({v for v, path in long_paths if follows(path, route)}) for route in routes}
    return {
        "->".join(route): (len(route), n, round(100.0 * n / passed[route[0]], 9))
        for route, n in counts.items() if n >= min_vehicles and 100.0 * n / passed[route[0]] >= min_pct
    }


def routes_of(df) -> dict:
    rows = df.collect()
    found = {r.route: (r.n_sensors, r.n_vehicles, round(r.pct_of_first, 9)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_routes_equal_search_of_every_sequence(spark):
    # Made-up passages: short trips with returns and equal times, and two plates that pass everything all day.
    rng = np.random.default_rng(5)
    start = dt.datetime(2026, 1, 1)
    sensors = list("ABCDE")
    rows = [
        (f"v{v}", trip, start + dt.timedelta(minutes=int(m)), sensors[int(rng.integers(5))])
        for v in range(25) for trip in (1, 2) for m in np.sort(rng.integers(0, 8, rng.integers(1, 8)))
    ]
    rows += [(plate, 1, start + dt.timedelta(minutes=i // 2), sensors[int(rng.integers(5))]) for plate in ("", "unread") for i in range(300)]
    table = spark.createDataFrame(rows + rows[:40], PASSAGES)
    for min_vehicles, min_pct in ((5, 0.1), (4, 30.0)):
        want = shared_routes(rows, min_vehicles, min_pct)
        assert want and routes_of(frequent_routes(table, min_vehicles, min_pct)) == want
    assert frequent_routes(table.limit(0)).count() == 0


def test_routes_of_tables(spark, sf_tiny):
    pings = spark.read.parquet(f"{sf_tiny}/pings.parquet")
    rows = [tuple(r) for r in trip_passages(pings).collect()]
    assert routes_of(frequent_routes(trip_passages(pings))) == shared_routes(rows, 5, 0.1)


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    same = labels[:, None] == labels[None, :]
    ends = weights.sum()
    volume = weights.sum(1)
    return float((weights / ends - np.outer(volume, volume) / ends**2)[same].sum())


def check_communities(pairs, result) -> None:
    """No single move and no merge of two groups raises the modularity, computed anew for each."""
    result = result.sort_values("sensor_id").reset_index(drop=True)
    place = {s: i for i, s in enumerate(result["sensor_id"])}
    weights = np.zeros((len(place), len(place)))
    for o, d, n in pairs:
        if o != d:
            weights[place[o], place[d]] += n
            weights[place[d], place[o]] += n
    assert weights.sum(1).astype(int).tolist() == result["n_trips"].tolist() and (result["n_trips"] > 0).all()
    labels = result["community_id"].to_numpy()
    assert list(dict.fromkeys(labels)) == list(range(labels.max() + 1))
    reached = modularity(weights, labels)
    assert np.allclose(result["modularity"], reached)
    for i, to in itertools.product(range(len(labels)), range(labels.max() + 2)):
        moved = labels.copy()
        moved[i] = to
        assert modularity(weights, moved) <= reached + 1e-6
    for a, b in itertools.combinations(range(labels.max() + 1), 2):
        assert modularity(weights, np.where(labels == b, a, labels)) <= reached + 1e-6


def test_communities_of_made_up_flows(spark):
    rng = np.random.default_rng(8)
    names = [f"S{i:02d}" for i in range(24)]
    # Three towns with much traffic inside and little between them; S00 exchanges trips with everybody.
    pairs = [(a, b, int(rng.integers(1, 30 if i % 3 == j % 3 or not i else 4))) for i, a in enumerate(names) for j, b in enumerate(names) if rng.random() < 0.5]
    table = spark.createDataFrame(pairs, "origin_sensor string, dest_sensor string, n_trips long")
    check_communities(pairs, traffic_communities(table).toPandas())
    assert traffic_communities(table.limit(0)).count() == 0


def test_communities_of_tables(spark, sf_small):
    pairs = sensor_pair_counts(all_trips(spark.read.parquet(f"{sf_small}/pings.parquet"))).select("origin_sensor", "dest_sensor", "n_trips").collect()
    check_communities([tuple(r) for r in pairs], jobs.traffic_communities_job(spark, sf_small).toPandas())


def test_route_rounds_carry_numbers_for_ids(spark, monkeypatch):
    written = []
    save = RoundTables.save
    monkeypatch.setattr(RoundTables, "save", lambda self, df: written.append(df.schema.simpleString()) or save(self, df))
    rows = [(f"plate {v}", 1, dt.datetime(2026, 1, 1, 8, m), s) for v in range(5) for m, s in enumerate(["S2", "S1", "S3"])]
    table = spark.createDataFrame(rows, "vehicle_id string, trip_seq long, ts timestamp_ntz, sensor_id string")
    found = [(r.route, r.n_sensors, r.n_vehicles, r.pct_of_first) for r in frequent_routes(table).collect()]
    assert found == [("S2->S1->S3", 3, 5, 100.0)]
    assert written and not any("string" in schema for schema in written)
    assert frequent_routes(table.limit(0)).count() == 0
