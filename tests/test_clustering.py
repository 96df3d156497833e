"""Comparison clusterings checked against brute force on the sensor points of the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflow.operators import clustering as C
from odflow.operators import spatial as S
from odflow.plans import jobs


@pytest.fixture(scope="module")
def points(spark, sf_tiny):
    pings = spark.read.parquet(f"{sf_tiny}/pings.parquet")
    return S.located_points(S.sensor_catalog(pings)).toPandas().sort_values("id").reset_index(drop=True)


def _partition(labels: dict) -> set[frozenset]:
    groups: dict = {}
    for key, label in labels.items():
        groups.setdefault(label, set()).add(key)
    return {frozenset(g) for g in groups.values()}


def test_kmeans_is_a_fixed_point(spark, sf_tiny, points):
    got = jobs.kmeans_zones_job(spark, sf_tiny).toPandas()
    assert sorted(got["sensor_id"]) == sorted(points["id"])
    merged = points.merge(got, left_on="id", right_on="sensor_id")
    centres = merged.groupby("cluster_id")[["lat", "lon"]].mean()
    assert len(centres) == 3
    for _, p in merged.iterrows():
        d = ((centres["lat"] - p["lat"]) ** 2 + (centres["lon"] - p["lon"]) ** 2).to_numpy()
        assert d[list(centres.index).index(p["cluster_id"])] <= d.min() + 1e-12


def _average_linkage(xy: np.ndarray, k: int) -> list[int]:
    clusters = {i: [i] for i in range(len(xy))}
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    while len(clusters) > k:
        best = None
        keys = sorted(clusters)
        for i, a in enumerate(keys):
            for b in keys[i + 1 :]:
                d = dist[np.ix_(clusters[a], clusters[b])].mean()
                if best is None or d < best[0]:
                    best = (d, a, b)
        _, a, b = best
        clusters[a] += clusters.pop(b)
    label = [0] * len(xy)
    for c, members in clusters.items():
        for m in members:
            label[m] = c
    return label


def test_average_linkage_matches_brute_force(spark, sf_tiny, points):
    got = jobs.agglomerative_zones_job(spark, sf_tiny).toPandas()
    want = _average_linkage(points[["lat", "lon"]].to_numpy(), 3)
    assert _partition(dict(zip(got["sensor_id"], got["cluster_id"]))) == _partition(dict(zip(points["id"], want)))


def _haversine(a, b, r=6371.0088):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(h))


def test_silhouette_brute_force_and_full_sample(spark, sf_tiny):
    labelled = jobs._density_points(spark, sf_tiny)
    pts = labelled.where("cluster_id >= 0").toPandas()
    xy = pts[["lat", "lon"]].to_numpy()
    lab = pts["cluster_id"].to_numpy()
    values = []
    for i in range(len(xy)):
        own = [j for j in range(len(xy)) if lab[j] == lab[i] and j != i]
        if not own:
            values.append(0.0)
            continue
        a = np.mean([_haversine(xy[i], xy[j]) for j in own])
        b = min(np.mean([_haversine(xy[i], xy[j]) for j in range(len(xy)) if lab[j] == c]) for c in set(lab) if c != lab[i])
        values.append((b - a) / max(a, b))
    exact = C.silhouette(labelled).first()
    assert exact["silhouette"] == pytest.approx(float(np.mean(values)), abs=1e-9)
    sampled = C.sampled_silhouette(labelled, m=len(xy) + 5).first()
    assert sampled["estimate"] == pytest.approx(exact["silhouette"], abs=1e-12)
    assert sampled["n_scored"] == len(xy)


def _silhouette(points) -> float:
    """Mean silhouette of ``(lat, lon, cluster)`` by all pairs."""
    scores = []
    for i, p in enumerate(points):
        far: dict = {}
        for j, q in enumerate(points):
            if i != j:
                far.setdefault(q[2], []).append(_haversine(p, q))
        if p[2] not in far:
            scores.append(0.0)
            continue
        own, other = np.mean(far.pop(p[2])), min(map(np.mean, far.values()))
        scores.append((other - own) / max(own, other))
    return float(np.mean(scores))


def test_model_comparison(spark, sf_tiny, points):
    rows = {r.model: r for r in jobs.compare_clusterings_job(spark, sf_tiny).collect()}
    assert len(rows) == 3
    density = jobs._density_points(spark, sf_tiny).toPandas()
    linkage = points.assign(cluster_id=_average_linkage(points[["lat", "lon"]].to_numpy(), 3))
    for model, labelled in (("DBSCAN", density), ("Agglomerative", linkage)):
        zoned = labelled[labelled["cluster_id"] >= 0]
        assert rows[model].silhouette == pytest.approx(_silhouette(zoned[["lat", "lon", "cluster_id"]].values.tolist()), abs=6e-5)
        assert (rows[model].n_zones, rows[model].n_noise) == (zoned["cluster_id"].nunique(), len(labelled) - len(zoned))
    assert (rows["K-Means"].n_zones, rows["K-Means"].n_noise) == (3, 0) and -1 <= rows["K-Means"].silhouette <= 1


@pytest.mark.parametrize("order", ["inwards", "shuffled"])
def test_a_long_chain_is_one_zone(spark, order):
    # Ids rise from both ends, or not in any order, which slows labels that spread hop by hop.
    n = 1000
    names = [min(i, n - 1 - i) * 2 + (i >= n // 2) for i in range(n)] if order == "inwards" else np.random.default_rng(1).permutation(n).tolist()
    chain = [(f"S{name:05d}", 0.0, i * 0.0155) for i, name in enumerate(names)]
    zones = C.dbscan_zones(spark.createDataFrame([*chain, ("T", 40.0, 0.0)], "id string, lat double, lon double"))
    got = {(r.cluster_id, r.n) for r in zones.groupBy("cluster_id").agg(F.count("*").alias("n")).collect()}
    assert got == {(0, n), (-1, 1)}


def test_coincident_points_still_fill_k_clusters(spark):
    points = spark.createDataFrame([(f"S{i}", float(i % 2), 0.0) for i in range(6)], "id string, lat double, lon double")
    labels = {r.id: r.cluster_id for r in C.kmeans_zones(points, 3).collect()}
    assert set(labels.values()) == {0, 1, 2}
    for group in _partition(labels):
        assert len({int(i[1]) % 2 for i in group}) == 1
    with pytest.raises(ValueError):
        C.kmeans_zones(points.limit(2), 3)


def test_equal_linkage_heights_keep_k_clusters(spark):
    # Points at equal distances: many merges of one height, some resting on others.
    points = spark.createDataFrame([(f"S{i}", float(i), 0.0) for i in range(8)] + [("T", 100.0, 0.0)], "id string, lat double, lon double")
    labels = {r.id: r.cluster_id for r in C.agglomerative_zones(points, 3).collect()}
    assert len(set(labels.values())) == 3 and frozenset({"T"}) in _partition(labels)


def test_pairs_in_blocks_are_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(C, "PAIR_BLOCK", 7)
    ids = spark.range(40)
    pairs = C.pairs_in_blocks(ids.withColumnRenamed("id", "x"), ids.withColumnRenamed("id", "y"), "x", "y", 40).collect()
    assert len(pairs) == 1600 and len(set(pairs)) == 1600
