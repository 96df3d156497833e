"""Sensitivity of the results to the silence threshold.

All figures come from :func:`odflow.operators.trips.sweep_trips`, which segments the pings
under every threshold in one pass. Per-threshold results are small (one row or ten rows per
threshold), so the final joins between them move almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.operators.trips import sweep_trips, top_sensor_corridors, trip_statistics
from odflow.session import RoundTables
from odflow.settings import BASELINE_GAP, MIN_OVERLAP, PERIOD_END, PERIOD_START, SWEEP_GAPS, TOP_CORRIDORS


def _thresholds(spark: SparkSession, gaps: Sequence[int]) -> DataFrame:
    """The thresholds as a table, so that a threshold without trips still gets its row."""
    return spark.createDataFrame([(int(g),) for g in gaps], "gap_min int")


def _check_baseline(gaps: Sequence[int], baseline: int) -> None:
    if int(baseline) not in {int(g) for g in gaps}:
        raise ValueError(f"baseline threshold {baseline} is not among the thresholds {list(gaps)}")


def trip_counts(swept: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Trips per threshold, 0 where a threshold has none."""
    counts = swept.groupBy("gap_min").agg(F.count(F.lit(1)).cast("long").alias("n_trips"))
    return (
        _thresholds(swept.sparkSession, gaps)
        .join(counts, "gap_min", "left")
        .select("gap_min", F.coalesce(F.col("n_trips"), F.lit(0)).cast("long").alias("n_trips"))
    )


def baseline_variation(counts: DataFrame, baseline: int = BASELINE_GAP) -> DataFrame:
    """``pct_vs_baseline = (n_trips / baseline n_trips - 1) * 100``; NULL when the baseline has no trips.

    The baseline count is a scalar subquery over the per-threshold counts.
    """
    base = counts.where(F.col("gap_min") == int(baseline)).agg(F.max("n_trips")).scalar()
    pct = (F.try_divide(F.col("n_trips").cast("double"), F.when(base > 0, base)) - 1.0) * 100.0
    return counts.select("gap_min", "n_trips", pct.alias("pct_vs_baseline"))


def corridor_lists(top: DataFrame) -> DataFrame:
    """Per threshold, its top corridor labels in rank order, as one array."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "corridor")))
    return top.groupBy("gap_min").agg(F.transform(ranked, lambda x: x["corridor"]).alias("top_corridors"))


def corridor_overlap(lists: DataFrame, gaps: Sequence[int], baseline: int = BASELINE_GAP) -> DataFrame:
    """How many of each threshold's top corridors are also in the baseline's; rank is ignored."""
    base = lists.where(F.col("gap_min") == int(baseline)).agg(F.first("top_corridors")).scalar()
    overlap = F.coalesce(F.size(F.array_intersect(F.col("top_corridors"), base)), F.lit(0))
    full = _thresholds(lists.sparkSession, gaps).join(lists, "gap_min", "left")
    return full.select("gap_min", F.when(F.col("top_corridors").isNull(), F.lit(0)).otherwise(overlap).cast("int").alias("top_overlap"))


def sensitivity_report(
    pings: DataFrame,
    gaps: Sequence[int] = SWEEP_GAPS,
    baseline: int = BASELINE_GAP,
    k: int = TOP_CORRIDORS,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """The threshold study: trip statistics, top corridors, change and overlap per threshold.

    The baseline must be one of the thresholds. Trip and vehicle ids do not appear. The swept
    trips feed four summaries and two baseline lookups, so the columns these need are written once into
    the shared folder instead of being segmented again for each.
    """
    _check_baseline(gaps, baseline)
    swept = sweep_trips(pings, gaps, start, end).select("gap_min", "duration_min", "n_pings", "origin_sensor", "dest_sensor")
    swept = RoundTables(pings.sparkSession, "sweep").keep(swept)
    stats = trip_statistics(swept, by=["gap_min"])
    lists = corridor_lists(top_sensor_corridors(swept, k=k, by=["gap_min"]))
    variation = baseline_variation(trip_counts(swept, gaps), baseline)
    overlap = corridor_overlap(lists, gaps, baseline)
    thresholds = _thresholds(pings.sparkSession, gaps)
    joined = (
        thresholds.join(stats.drop("n_trips"), "gap_min", "left")
        .join(variation, "gap_min", "left")
        .join(lists, "gap_min", "left")
        .join(overlap, "gap_min", "left")
    )
    return joined.select(
        F.col("gap_min").cast("int").alias("gap_min"),
        "n_trips",
        "avg_duration_min",
        "median_duration_min",
        "p95_duration_min",
        F.coalesce(F.col("n_same_sensor"), F.lit(0)).cast("long").alias("n_same_sensor"),
        "pct_same_sensor",
        F.coalesce(F.col("n_od_pairs"), F.lit(0)).cast("long").alias("n_od_pairs"),
        "avg_pings",
        F.coalesce(F.col("top_corridors"), F.array().cast("array<string>")).alias("top_corridors"),
        "pct_vs_baseline",
        "top_overlap",
    )


def stability_verdict(overlap: DataFrame, baseline: int = BASELINE_GAP, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """Minimum and mean overlap over the thresholds other than the baseline; stable at ``min_overlap``."""
    others = overlap.where(F.col("gap_min") != int(baseline))
    return others.agg(
        F.min("top_overlap").cast("int").alias("min_overlap"),
        F.avg("top_overlap").alias("mean_overlap"),
    ).withColumn("stable", F.col("min_overlap") >= F.lit(int(min_overlap)))
