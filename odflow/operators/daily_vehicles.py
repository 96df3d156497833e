"""Distinct vehicles of any span of days from one small stored figure per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sketch of 2^13 registers errs by about 1.2 percent (one standard deviation) and takes 8 KB.
SKETCH_BITS = 13


def vehicle_sketches(pings: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(date, sketch)``: a mergeable distinct count of the vehicles of each date, without their ids.

    Sketches are built on the map side, so a date ships one small row per task. The empty plate is a vehicle too.
    """
    known = pings.where(F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(F.to_date("ts").alias("date")).agg(F.hll_sketch_agg(F.xxhash64("vehicle_id"), bits).alias("sketch"))


def vehicles_in_ranges(sketches: DataFrame) -> DataFrame:
    """``(from_date, to_date, n_vehicles)`` for every span between two dates of the stored ``sketches``.

    Each first date merges the dates that follow one by one, so every longer span costs one more merge.
    """
    span = Window.partitionBy("from_date").orderBy("to_date")
    ends = sketches.withColumnRenamed("date", "to_date")
    spans = sketches.select(F.col("date").alias("from_date")).join(ends, F.col("from_date") <= F.col("to_date"))
    return spans.select("from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span)).alias("n_vehicles"))
