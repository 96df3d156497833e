"""Clustering of point sets as Spark jobs: density zones, k-means, average linkage, silhouette.

Points are DataFrames of ``(id, lat, lon)`` in degrees. Nothing is collected to the driver; the
iterative algorithms run one small job per round and checkpoint each round into the shared
folder, which cuts the lineage and lets a lost executor be recovered from the last round.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import haversine_km
from odflow.operators.components import edge_components
from odflow.operators.ranking import sequential_index
from odflow.operators.spatial import radius_neighbors
from odflow.session import RoundTables
from odflow.settings import EARTH_RADIUS_KM, EPS_KM, MIN_SAMPLES

# Points per block of an all-pairs join; a task meets two blocks at a time.
PAIR_BLOCK = 2000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex ``id`` with the smallest id reachable over ``edges (src, dst)``."""
    found = edge_components(edges)
    return vertices.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def pairs_in_blocks(left: DataFrame, right: DataFrame, left_id: str, right_id: str, n: int) -> DataFrame:
    """Every row of ``left`` beside every row of ``right``, for results that need all pairs.

    Both sides are dealt into blocks and each pair of blocks is one group of an equi-join, so no side
    is broadcast and the pairs are spread over all tasks.
    """
    blocks = F.lit(max(1, -(-n // PAIR_BLOCK)))
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    a = left.withColumn("_a", F.pmod(F.hash(left_id), blocks)).withColumn("_b", every)
    b = right.withColumn("_b", F.pmod(F.hash(right_id), blocks)).withColumn("_a", every)
    return a.join(b, ["_a", "_b"]).drop("_a", "_b")


def dbscan_zones(
    points: DataFrame,
    eps_km: float = EPS_KM,
    min_samples: int = MIN_SAMPLES,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Density clusters under great-circle distance (DBSCAN), noise labelled -1.

    A point is core when at least ``min_samples`` points, itself included, lie within
    ``eps_km``. Clusters are the connected components of core points joined when within
    ``eps_km``; they are numbered from 0 in ascending order of their smallest core id. A
    non-core point within reach of a core point is a border point of the lowest-numbered such
    cluster; every other point is noise. Returns the input columns plus ``cluster_id``.
    Fewer than two points is an error.
    """
    n_points = points.count()
    if n_points < 2:
        raise ValueError(f"density zoning needs at least two points, got {n_points}")
    if points.where(F.col("lat").isNull() | F.col("lon").isNull()).limit(1).count():
        raise ValueError("points must have both coordinates")
    pairs = radius_neighbors(points.select("id", "lat", "lon"), eps_km, radius_km).select("id_a", "id_b").checkpoint(eager=True)
    degree = pairs.groupBy("id_a").agg(F.count(F.lit(1)).alias("_deg"))
    core = (
        points.select("id")
        .join(degree, points["id"] == degree["id_a"], "left")
        .where(F.coalesce(F.col("_deg"), F.lit(0)) + 1 >= min_samples)
        .select("id")
        .checkpoint(eager=True)
    )
    core_edges = (
        pairs.join(core.withColumnRenamed("id", "id_a"), "id_a", "left_semi")
        .join(core.withColumnRenamed("id", "id_b"), "id_b", "left_semi")
        .select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    )
    comp = connected_components(core, core_edges)
    roots = comp.select(F.col("label").alias("root")).distinct()
    numbered = sequential_index(roots, ["root"], "cluster_id")
    core_labels = comp.join(numbered, comp["label"] == numbered["root"]).select("id", "cluster_id")
    border = (
        pairs.join(core.withColumnRenamed("id", "id_a"), "id_a", "left_anti")
        .join(core_labels.withColumnRenamed("id", "id_b"), "id_b")
        .groupBy("id_a")
        .agg(F.min("cluster_id").alias("cluster_id"))
        .withColumnRenamed("id_a", "id")
    )
    labels = core_labels.unionByName(border)
    return (
        points.join(labels, "id", "left")
        .withColumn("cluster_id", F.coalesce(F.col("cluster_id"), F.lit(-1)).cast("long"))
    )


# --- silhouette ------------------------------------------------------------------------------

def _silhouette_values(scored: DataFrame, reference: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per scored point, its silhouette against all reference points (noise already removed).

    Distances are summed per (scored point, cluster) right after the join, so the shuffle carries one
    row per scored point and cluster per task.
    """
    s = scored.select(
        F.col("id").alias("s_id"),
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        F.col("cluster_id").alias("s_cluster"),
    )
    r = reference.select(F.col("id").alias("r_id"), F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), F.col("cluster_id").alias("r_cluster"))

    dist = haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("r_lat"), F.col("r_lon"), radius_km)
    per_cluster = (
        pairs_in_blocks(s, r, "s_id", "r_id", reference.count())
        .where(F.col("s_id") != F.col("r_id"))
        .groupBy("s_id", "s_cluster", "r_cluster")
        .agg(F.sum(dist).alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_mean", F.col("_sum") / F.col("_cnt"))
    )
    own = F.col("s_cluster") == F.col("r_cluster")
    ab = per_cluster.groupBy("s_id").agg(
        F.max(F.when(own, F.col("_mean"))).alias("a"),
        F.min(F.when(~own, F.col("_mean"))).alias("b"),
    )
    sil = (
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest("a", "b") == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    scored_ids = scored.select(F.col("id").alias("s_id"))
    return scored_ids.join(ab, "s_id", "left").select("s_id", F.coalesce(sil, F.lit(0.0)).alias("s"))


def silhouette(labelled: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Mean silhouette under great-circle distance, noise (-1) left out.

    ``a`` is a point's mean distance to the rest of its cluster, ``b`` its smallest mean
    distance to another cluster, ``s = (b - a) / max(a, b)``, 0 for a point alone in its cluster.
    NULL with fewer than two clusters. The exact score visits every pair of points;
    :func:`sampled_silhouette` estimates it for very large sets.
    """
    pts = labelled.where(F.col("cluster_id") >= 0).select("id", "lat", "lon", "cluster_id").checkpoint(eager=True)
    values = _silhouette_values(pts, pts, radius_km)
    n_clusters = pts.agg(F.count_distinct("cluster_id")).scalar()
    return values.agg(F.avg("s").alias("_s"), F.count(F.lit(1)).cast("long").alias("n_points")).select(
        F.when(n_clusters >= 2, F.col("_s")).alias("silhouette"), "n_points", n_clusters.cast("long").alias("n_clusters")
    )


def sampled_silhouette(labelled: DataFrame, m: int = 10000, seed: int = 42, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Silhouette estimated from a uniform sample of ``min(n, m)`` scored points.

    Each sampled point is still scored against all points. The sample is the ``m`` points with
    the smallest seeded hash of their id, a top-k that every run repeats. Since each value lies
    in [-1, 1], the estimate is within 0.05 of the exact score except with probability below
    1e-5 at ``m = 10000``; with ``m >= n`` it is exact.
    """
    pts = labelled.where(F.col("cluster_id") >= 0).select("id", "lat", "lon", "cluster_id").checkpoint(eager=True)
    sample = pts.orderBy(F.xxhash64(F.col("id"), F.lit(seed)), F.col("id")).limit(m).checkpoint(eager=True)
    values = _silhouette_values(sample, pts, radius_km)
    n_clusters = pts.agg(F.count_distinct("cluster_id")).scalar()
    return values.agg(F.avg("s").alias("_s"), F.count(F.lit(1)).cast("long").alias("n_scored")).select(
        F.when(n_clusters >= 2, F.col("_s")).alias("estimate"), "n_scored"
    )


# --- k-means and average linkage on plain degrees --------------------------------------------


def renumber_by_smallest_id(assigned: DataFrame, label: str) -> DataFrame:
    """Number clusters 0, 1, ... in ascending order of each cluster's smallest point id."""
    firsts = assigned.groupBy(label).agg(F.min("id").alias("_first"))
    numbered = sequential_index(firsts, ["_first"], "cluster_id")
    return assigned.join(numbered.select(label, "cluster_id"), label).select(
        "id", F.col("cluster_id").cast("long").alias("cluster_id")
    )


def kmeans_zones(points: DataFrame, k: int = 3, seed: int = 42, restarts: int = 10, max_iter: int = 300) -> DataFrame:
    """Euclidean k-means on (lat, lon) in degrees, best of ``restarts`` starts, no noise.

    Each start is MLlib's distributed k-means with k-means|| seeding over the distinct positions, weighted
    by their points. A start that still moves after ``max_iter`` steps is run again with twice as
    many, so the result is a fixed point of the assignment step. The starts are submitted concurrently.
    Of those with ``k`` non-empty clusters, the one with the lowest within-cluster sum of squares is kept
    (the earliest on a tie); clusters are renumbered by smallest id. With fewer than ``k`` positions,
    points that share one are split, and fewer than ``k`` points are an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    tables = RoundTables(points.sparkSession, "kmeans")
    pts = tables.keep(points.select("id", "lat", "lon"))
    n = pts.count()
    if n < k:
        raise ValueError(f"cannot form {k} clusters from {n} points")
    places = tables.keep(pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("weight"), F.min("id").alias("first")))
    n_places = places.count()
    if n_places <= k:
        at_place = pts.join(places, ["lat", "lon"])
        spare = at_place.where(F.col("id") != F.col("first")).orderBy("id").limit(k - n_places).select("id", F.col("id").alias("own"))
        alone = at_place.join(spare, "id", "left").select("id", F.coalesce("own", "first").alias("_label"))
        return renumber_by_smallest_id(alone, "_label")
    vectors = VectorAssembler(inputCols=["lat", "lon"], outputCol="features")
    feats = vectors.transform(places).checkpoint(eager=True)

    def fit(start: int, mode: str = "k-means||"):
        steps = max_iter
        while True:
            means = KMeans(k=k, seed=seed + start, maxIter=steps, tol=0.0, initMode=mode, featuresCol="features", weightCol="weight")
            model = means.fit(feats)
            if model.summary.numIter < steps:
                return model
            steps *= 2

    def full(models: list) -> list:
        return [m for m in models if len(m.clusterCenters()) == k and min(m.summary.clusterSizes) > 0]

    # The starts are independent jobs; submitting them together lets Spark run them side by
    # side. The choice does not depend on finishing order: lowest cost, then earliest start.
    with ThreadPoolExecutor(max_workers=max(1, min(restarts, 8))) as pool:
        models = full(list(pool.map(fit, range(restarts))))
    start = restarts
    while not models:
        models = full([fit(start, "random")])
        start += 1
    best = min(models, key=lambda m: m.summary.trainingCost)
    assigned = best.transform(vectors.transform(pts)).select("id", F.col("prediction").alias("_label"))
    return renumber_by_smallest_id(assigned, "_label")


def agglomerative_zones(points: DataFrame, k: int = 3) -> DataFrame:
    """Bottom-up average-linkage clustering on (lat, lon) in degrees, cut at ``k`` clusters.

    A table of cluster pairs holds the sum and count of member distances, so a pair's average
    linkage is sum / count and merging two clusters only adds up rows. Each round merges every
    pair of mutual nearest neighbours at once; average linkage is reducible, so these parallel
    merges build the same tree as merging the closest pair one at a time. Rounds do not merge
    in height order, so the whole tree is built and the ``k - 1`` highest merges are undone.
    """
    n = points.count()
    if n < k:
        raise ValueError(f"cannot form {k} clusters from {n} points")
    rounds = RoundTables(points.sparkSession, "linkage")
    pts = rounds.keep(points.select("id", "lat", "lon"))
    a = pts.select(F.col("id").alias("ca"), F.col("lat").alias("la"), F.col("lon").alias("oa"))
    b = pts.select(F.col("id").alias("cb"), F.col("lat").alias("lb"), F.col("lon").alias("ob"))
    dist = F.sqrt(F.pow(F.col("la") - F.col("lb"), 2) + F.pow(F.col("oa") - F.col("ob"), 2))
    pairs = rounds.save(pairs_in_blocks(a, b, "ca", "cb", n).where(F.col("ca") < F.col("cb")).select("ca", "cb", dist.alias("s"), F.lit(1).cast("long").alias("c")))
    merges = None
    # Every round merges at least the closest pair, so one round per point is enough.
    for round_no in range(n):
        if pairs.isEmpty():
            break
        link = pairs.select("ca", "cb", (F.col("s") / F.col("c")).alias("d"))
        both = link.select(F.col("ca").alias("x"), F.col("cb").alias("y"), "d").unionByName(
            link.select(F.col("cb").alias("x"), F.col("ca").alias("y"), "d")
        )
        nn = both.groupBy("x").agg(F.min(F.struct("d", "y")).alias("_nn")).select("x", F.col("_nn.y").alias("y"), F.col("_nn.d").alias("d"))
        back = nn.select(F.col("x").alias("y"), F.col("y").alias("x"))
        mutual = nn.join(back, ["x", "y"]).where(F.col("x") < F.col("y"))
        step = rounds.keep(mutual.select(F.col("x").alias("lo"), F.col("y").alias("hi"), F.col("d").alias("height"), F.lit(round_no).alias("round")))
        merges = step if merges is None else merges.unionByName(step)
        relabel = step.select(F.col("hi").alias("_old"), F.col("lo").alias("_new"))
        ra = relabel.select(F.col("_old").alias("ca"), F.col("_new").alias("_na"))
        rb = relabel.select(F.col("_old").alias("cb"), F.col("_new").alias("_nb"))
        moved = (
            pairs.join(ra, "ca", "left")
            .join(rb, "cb", "left")
            .select(F.coalesce("_na", "ca").alias("_a"), F.coalesce("_nb", "cb").alias("_b"), "s", "c")
            .where(F.col("_a") != F.col("_b"))
        )
        pairs = rounds.save(
            moved.groupBy(F.least("_a", "_b").alias("ca"), F.greatest("_a", "_b").alias("cb")).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        )
    if n == k:
        return renumber_by_smallest_id(pts.select("id", F.col("id").alias("label")), "label")
    # Merges of equal height rest on those of earlier rounds, which must therefore be undone last.
    ordered = sequential_index(rounds.keep(merges), ["height", "round", "lo", "hi"], "_rank")
    kept = ordered.where(F.col("_rank") < n - k)
    edges = kept.select(F.col("lo").alias("src"), F.col("hi").alias("dst")).unionByName(kept.select(F.col("hi").alias("src"), F.col("lo").alias("dst")))
    comp = connected_components(pts.select("id"), edges)
    return renumber_by_smallest_id(comp, "label")


def compare_models(models: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per labelled point set: silhouette to 4 places (0.0 below two clusters), zones, noise.

    Each entry is ``(model name, points with cluster_id, assumption text)``.
    """
    rows = None
    for name, labelled, assumption in models:
        sil = silhouette(labelled).select(F.round(F.coalesce(F.col("silhouette"), F.lit(0.0)), 4).alias("silhouette"))
        counts = labelled.agg(
            F.count_distinct(F.when(F.col("cluster_id") >= 0, F.col("cluster_id"))).cast("long").alias("n_zones"),
            F.count_if(F.col("cluster_id") < 0).cast("long").alias("n_noise"),
        )
        row = counts.select(
            F.lit(name).alias("model"),
            sil.select("silhouette").scalar().alias("silhouette"),
            "n_zones",
            "n_noise",
            F.lit(assumption).alias("assumption"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
