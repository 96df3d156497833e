"""Moves of vehicles between sensors: travel times per link, and moves that no vehicle could make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.geo import haversine_km
from odflow.functions.timefn import clock_seconds, minute_index
from odflow.operators.trips import PING_ORDER, minute_rows
from odflow.settings import GAP_MIN, MAX_KMH


def vehicle_moves(pings: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Successive pings of a vehicle at different sensors, over all pings with a vehicle and a time.

    Returns ``(vehicle_id, n_pings, is_move, before, after, seconds, impossible)``. Rows that are no move
    only carry ``n_pings``, which adds up to the vehicle's pings. A move is impossible when it would
    take more than ``max_kmh`` in a straight line, with times under a second taken as one; one that
    lacks a position never is.

    Pings are compared within each minute, and minutes by their first and last ping. The placeholder plate
    of unread vehicles is thereby spread over its minutes, and its window holds one row for each.
    """
    known = pings.where(F.col("ts").isNotNull() & F.col("vehicle_id").isNotNull())
    last = F.lag("_last").over(Window.partitionBy("vehicle_id").orderBy("_m"))
    between = minute_rows(known).select("vehicle_id", F.col("_n").alias("n_pings"), last.alias("before"), F.col("_first").alias("after"))
    earlier = F.lag("after").over(Window.partitionBy("vehicle_id", "_m").orderBy("after"))
    within = known.select("vehicle_id", minute_index(F.col("ts")).alias("_m"), F.struct(*PING_ORDER).alias("after")).select(
        "vehicle_id", F.lit(0).cast("long").alias("n_pings"), earlier.alias("before"), "after"
    )
    is_move = F.coalesce(F.col("before.sensor_id") != F.col("after.sensor_id"), F.lit(False))
    ends = [F.col(f"{side}.{c}") for side in ("before", "after") for c in ("lat", "lon")]
    located = F.forall(F.array(*ends), lambda c: c.isNotNull() & ~F.isnan(c))
    steps = between.unionByName(within).withColumn("is_move", is_move).where("is_move or n_pings > 0")
    return steps.withColumn("seconds", clock_seconds(F.col("after.ts")) - clock_seconds(F.col("before.ts"))).withColumn(
        "impossible", F.col("is_move") & located & (haversine_km(*ends) * 3600 / F.greatest(F.col("seconds"), F.lit(1.0)) > max_kmh)
    )


def implausible_plates(pings: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Vehicles with impossible moves: placeholders of unread plates, and plates that several vehicles carry."""
    return (
        vehicle_moves(pings, max_kmh).groupBy("vehicle_id")
        .agg(
            F.sum("n_pings").cast("long").alias("n_pings"),
            F.count_if("is_move").cast("long").alias("n_moves"),
            F.count_if("impossible").cast("long").alias("n_impossible"),
        )
        .where("n_impossible > 0")
        .withColumn("pct_impossible", F.col("n_impossible") * 100.0 / F.col("n_moves"))
    )


def corridor_travel_times(pings: DataFrame, max_gap_min: int = GAP_MIN, max_kmh: float = MAX_KMH) -> DataFrame:
    """Median travel time of each link between two sensors by hour of the day, against the link's usual time.

    A passage is a possible move within ``max_gap_min`` minutes. Passages are first counted per link, hour and
    travel time. As a travel time is a number of seconds below that limit, the rows of a link are few,
    however busy it is, and its exact medians are taken from them.
    """
    gap = minute_index(F.col("after.ts")) - minute_index(F.col("before.ts"))
    counted = (
        vehicle_moves(pings, max_kmh).where(F.col("is_move") & ~F.col("impossible") & (gap <= max_gap_min))
        .groupBy(F.col("before.sensor_id").alias("from_sensor"), F.col("after.sensor_id").alias("to_sensor"), F.hour("before.ts").alias("hour"), "seconds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    median = F.percentile("seconds", F.lit(0.5), F.col("n"))
    return (
        counted.withColumn("link_median_s", median.over(Window.partitionBy("from_sensor", "to_sensor")))
        .groupBy("from_sensor", "to_sensor", "hour")
        .agg(F.sum("n").cast("long").alias("n_passages"), median.alias("median_s"), F.first("link_median_s").alias("link_median_s"))
        .withColumn("delay_ratio", F.try_divide("median_s", "link_median_s"))
    )
