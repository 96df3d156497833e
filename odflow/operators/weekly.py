"""How far the weeks of traffic resemble one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.trips import rank_corridors
from odflow.operators.zones import MATRIX_KEYS, matrix_of_pairs
from odflow.settings import PERIOD_START, TOP_CORRIDORS


def weekly_validation(pairs: DataFrame, zones: DataFrame, baseline: str = PERIOD_START, k: int = TOP_CORRIDORS) -> DataFrame:
    """Volume, duration, busiest corridors and zone matrix of each week against the baseline week.

    ``pairs`` counts trips by ``week_start``, ``start_date`` and pair of end sensors. ``matrix_overlap`` sums, over
    the matrix, the smaller of the shares that a row has in the week's and the baseline's trips: 1 for equal
    distributions, 0 for disjoint ones. Figures that would divide by a total of zero are NULL.
    """
    is_base = F.col("week_start") == F.lit(baseline[:10]).cast("date")
    weeks = pairs.groupBy("week_start").agg(
        F.count_distinct("start_date").cast("int").alias("n_days"),
        F.sum("n_trips").cast("long").alias("n_trips"),
        (F.sum("total_min") / F.sum("n_trips")).alias("avg_duration_min"),
    )
    n_base = weeks.where(is_base).agg(F.max("n_trips")).scalar()

    counts = pairs.groupBy("week_start", "origin_sensor", "dest_sensor").agg(F.sum("n_trips").cast("long").alias("n_trips"))
    top = rank_corridors(counts, k, by=["week_start"]).select("week_start", "origin_sensor", "dest_sensor")
    shared = top.join(top.where(is_base).drop("week_start"), ["origin_sensor", "dest_sensor"])
    overlap = shared.groupBy("week_start").agg(F.count(F.lit(1)).cast("int").alias("top_overlap"))

    matrix = matrix_of_pairs(pairs, zones, by=["week_start"]).select("week_start", *MATRIX_KEYS, "n_trips")
    totals = matrix.groupBy("week_start").agg(F.sum("n_trips").alias("total"))
    shares = matrix.join(totals, "week_start").select("week_start", *MATRIX_KEYS, (F.col("n_trips") / F.col("total")).alias("share"))
    base = shares.where(is_base).select(*MATRIX_KEYS, F.col("share").alias("base_share"))
    # Weeks without a common row overlap by 0; without any baseline row there is nothing to compare with.
    has_base = base.agg(F.count(F.lit(1)) > 0).scalar()
    common = shares.join(base, list(MATRIX_KEYS), "left").groupBy("week_start").agg(
        F.coalesce(F.sum(F.when(F.col("base_share").isNotNull(), F.least("share", "base_share"))), F.lit(0.0)).alias("common")
    )
    return weeks.join(overlap, "week_start", "left").join(common, "week_start", "left").select(
        "week_start", "n_days", "n_trips", "avg_duration_min",
        ((F.col("n_trips") / n_base - 1) * 100).alias("pct_vs_baseline"),
        F.coalesce("top_overlap", F.lit(0)).alias("top_overlap"),
        F.when(has_base, F.col("common")).alias("matrix_overlap"),
    )
