"""Speeding against the limit in force, where pings that lack a limit take the sensor's last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.timefn import hour_start


def with_limit_in_force(pings: DataFrame) -> DataFrame:
    """Pings with ``speed`` and ``limit`` (NULL or NaN both missing as NULL) and ``taken``.

    A missing limit is the one of the sensor's latest ping that has one and is not later, the highest if that time has
    several. The search runs within each hour of a sensor; only the last limit of each hour is handed on
    to later hours. A busy sensor is thereby spread over its hours.
    """
    known = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    own = known("speed_limit")
    rows = pings.select("sensor_id", "ts", hour_start(F.col("ts")).alias("_hour"), known("speed").alias("speed"), own.alias("own"))
    reported = F.when(F.col("own").isNotNull() & F.col("ts").isNotNull(), F.struct("ts", "own"))
    so_far = Window.partitionBy("sensor_id", "_hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("sensor_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("sensor_id", "_hour").agg(F.max(reported).alias("_last"))
    handed_on = hours.select("sensor_id", "_hour", F.max("_last").over(earlier).alias("_before"))
    found = rows.withColumn("_within", F.max(reported).over(so_far)).join(handed_on, ["sensor_id", "_hour"], "left")
    return found.select(
        "sensor_id", "ts", "speed",
        F.coalesce("own", "_within.own", "_before.own").alias("limit"),
        (F.col("own").isNull() & F.coalesce("_within.own", "_before.own").isNotNull()).alias("taken"),
    )


def speeding_by_limit_in_force(pings: DataFrame) -> DataFrame:
    """Pings with a speed and a limit per sensor, those whose limit was taken, and those above it.

    Every sensor has a row; its share is NULL if none of its pings can be judged.
    """
    measured = F.col("speed").isNotNull() & F.col("limit").isNotNull()
    counts = with_limit_in_force(pings).groupBy("sensor_id").agg(
        F.count_if(measured).alias("n_measured"),
        F.count_if(measured & F.col("taken")).alias("n_limit_taken"),
        F.count_if(measured & (F.col("speed") > F.col("limit"))).alias("n_speeding"),
    )
    return counts.withColumn("pct_speeding", F.try_divide(F.col("n_speeding") * 100.0, F.col("n_measured")))
