"""Groups of sensors that exchange more trips than their volumes let expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.ranking import sequential_index
from odflow.session import RoundTables


def traffic_communities(pair_counts: DataFrame, min_gain: float = 1e-7) -> DataFrame:
    """Group sensors by ``pair_counts (origin_sensor, dest_sensor, n_trips)`` so that modularity is at a local maximum.

    Returns ``(sensor_id, community_id, n_trips, modularity)``. Neither moving a sensor to another or a new group nor
    merging two groups would raise modularity by more than ``min_gain``.

    Sensors start alone. Each round weighs every possible merge of two groups, or every move of one sensor, and makes
    those that are the best for both groups they touch. Such changes share no group, so their gains add up exactly,
    and the best of all is always among them. Merges and moves take turns until neither gains.
    """
    tables = RoundTables(pair_counts.sparkSession, "communities")
    pairs = pair_counts.where("origin_sensor != dest_sensor")
    both_ways = F.array(
        F.struct(F.col("origin_sensor").alias("sensor_id"), F.col("dest_sensor").alias("other")),
        F.struct(F.col("dest_sensor").alias("sensor_id"), F.col("origin_sensor").alias("other")),
    )
    links = tables.keep(pairs.select(F.inline(both_ways), "n_trips").groupBy("sensor_id", "other").agg(F.sum("n_trips").alias("w")))
    # Every trip has two ends, so this is twice the number of trips.
    ends = float(links.agg(F.sum("w")).first()[0] or 0)
    # A group is named by a sensor and the round in which that sensor founded it.
    groups = tables.save(links.groupBy("sensor_id").agg(F.sum("w").alias("n_trips")).withColumn("group", F.struct("sensor_id", F.lit(0).alias("round"))))
    made, idle, merging = 0, 0, True
    while idle < 2:
        made += 1
        changes = tables.keep(_best_changes(_merges(links, groups, ends) if merging else _moves(links, groups, ends, made), min_gain))
        if changes.isEmpty():
            idle, merging = idle + 1, not merging
            continue
        idle = 0
        key = "group" if merging else "sensor_id"
        new = changes.select(F.col("from" if merging else "sensor_id").alias(key), F.col("to").alias("_to"))
        groups = tables.save(groups.join(new, key, "left").select("sensor_id", "n_trips", F.coalesce("_to", "group").alias("group")))
    return _numbered(links, groups, ends)


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Trips between each sensor and each group that it has trips with, with the sensor's own group and volume."""
    other = groups.select(F.col("sensor_id").alias("other"), F.col("group").alias("to"))
    weights = links.join(other, "other").groupBy("sensor_id", "to").agg(F.sum("w").alias("w"))
    return weights.join(groups.withColumnRenamed("group", "from"), "sensor_id")


def _volumes(groups: DataFrame, name: str) -> DataFrame:
    return groups.groupBy(F.col("group").alias(name)).agg(F.sum("n_trips").alias(f"{name}_ends"))


def _merges(links: DataFrame, groups: DataFrame, ends: float) -> DataFrame:
    """Gain of merging each two groups with trips between them; the later-named group joins the other."""
    weights = _between(links, groups).where(F.col("from") > F.col("to")).groupBy("from", "to").agg(F.sum("w").alias("w"))
    sized = weights.join(_volumes(groups, "from"), "from").join(_volumes(groups, "to"), "to")
    gain = 2 * (F.col("w") / ends - F.col("from_ends") / ends * (F.col("to_ends") / ends))
    return sized.select("from", "to", F.lit("").alias("sensor_id"), gain.alias("gain"))


def _moves(links: DataFrame, groups: DataFrame, ends: float, made: int) -> DataFrame:
    """Gain of moving each sensor to each group that it has trips with, and to a new group of its own.

    A group without trips to the sensor never gains more than a new one.
    """
    weights = _between(links, groups)
    founded = F.struct("sensor_id", F.lit(made).alias("round"))
    alone = groups.select("sensor_id", founded.alias("to"), F.lit(0).alias("w"), "n_trips", F.col("group").alias("from"))
    own = weights.where(F.col("from") == F.col("to")).select("sensor_id", F.col("w").alias("_own"))
    options = weights.where(F.col("from") != F.col("to")).unionByName(alone).join(own, "sensor_id", "left")
    sized = options.join(_volumes(groups, "from"), "from").join(_volumes(groups, "to"), "to", "left").fillna(0, ["_own", "to_ends"])
    rest = F.col("from_ends") - F.col("n_trips")
    gain = 2 * ((F.col("w") - F.col("_own")) / ends - F.col("n_trips") / ends * ((F.col("to_ends") - rest) / ends))
    return sized.select("from", "to", "sensor_id", gain.alias("gain"))


def _best_changes(changes: DataFrame, min_gain: float) -> DataFrame:
    """The changes that gain most for both groups they touch; equal gains are told apart by name."""
    ranked = changes.where(F.col("gain") > min_gain).withColumn("rank", F.struct("gain", "from", "to", "sensor_id"))
    best = ranked.select(F.explode(F.array("from", "to")).alias("group"), "rank").groupBy("group").agg(F.max("rank").alias("rank"))
    return best.groupBy("rank").count().where("count = 2").select("rank.*")


def _numbered(links: DataFrame, groups: DataFrame, ends: float) -> DataFrame:
    inside = _between(links, groups).where(F.col("from") == F.col("to")).groupBy(F.col("to").alias("group")).agg(F.sum("w").alias("w"))
    totals = groups.groupBy("group").agg(F.sum("n_trips").alias("d"), F.min("sensor_id").alias("smallest")).join(inside, "group", "left").fillna(0, ["w"])
    modularity = totals.agg(F.sum(F.col("w") / ends - F.pow(F.col("d") / ends, 2)).alias("modularity"))
    numbers = sequential_index(totals.select("group", "smallest"), ["smallest"], "community_id")
    # The modularity is a single row.
    return groups.join(numbers, "group").join(F.broadcast(modularity)).select("sensor_id", "community_id", "n_trips", "modularity")
