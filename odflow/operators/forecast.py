"""Forecast of each sensor's speeds for a week, from the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.timefn import hour_start, week_start
from odflow.session import RoundTables
from odflow.settings import PERIOD_START


def congestion_forecast(pings: DataFrame, first_day: str = PERIOD_START) -> DataFrame:
    """Mean speed of each sensor and hour of the latest week, and its forecast from earlier weeks alone.

    A sensor's speed is forecast between its earlier mean and its mean at that weekday and hour. The second
    counts for more the more speeds it has, and the further such means differ beyond what chance explains:
    with variance ``noise`` within and ``spread`` between them, ``n`` speeds weigh ``n * spread / (n * spread + noise)``.
    Without any such difference, or without earlier speeds at that weekday and hour, the earlier mean is the forecast.

    Returns ``(sensor_id, hour_start, mean_speed, forecast_speed)`` for hours with a speed at sensors with earlier
    speeds. Pings without a time are left out, as are speeds that are NULL or NaN.
    """
    known = pings.where(F.col("ts").isNotNull() & F.col("speed").isNotNull() & ~F.isnan("speed"))
    hours = RoundTables(pings.sparkSession, "speeds").keep(
        known.groupBy("sensor_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"), F.sum(F.col("speed") * F.col("speed")).alias("squares"))
        .withColumn("week", week_start(F.col("hour_start"), first_day))
    )
    latest = hours.agg(F.max("week")).scalar()
    earlier = lambda c: F.sum(F.when(~F.col("is_latest"), F.col(c)))
    # A week has each weekday and hour once, so one group holds an hour of the latest week and all it is forecast from.
    slots = (
        hours.withColumn("is_latest", F.col("week") == latest)
        .groupBy("sensor_id", F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour"))
        .agg(
            F.max(F.when(F.col("is_latest"), F.struct("hour_start", (F.col("total") / F.col("n")).alias("mean_speed")))).alias("actual"),
            earlier("n").alias("n"), earlier("total").alias("total"), earlier("squares").alias("squares"),
        )
        .withColumn("mean", F.col("total") / F.col("n"))
    )
    # At most 168 rows for each sensor, however many pings it has.
    of_sensor = Window.partitionBy("sensor_id")
    whole = lambda c: F.sum(c).over(of_sensor)
    n_slots = F.count("n").over(of_sensor)
    usual = slots.withColumns({"all_n": whole("n"), "usual": whole("total") / whole("n")})
    varied = usual.withColumns({
        "noise": F.try_divide(whole(F.greatest(F.lit(0.0), F.col("squares") - F.col("total") * F.col("mean"))), F.col("all_n") - n_slots),
        "between": F.try_divide(whole(F.col("n") * F.pow(F.col("mean") - F.col("usual"), F.lit(2))), n_slots - 1),
        "typical_n": F.try_divide(F.col("all_n") - whole(F.col("n") * F.col("n")) / F.col("all_n"), n_slots - 1),
    })
    spread = F.greatest(F.lit(0.0), F.try_divide(F.col("between") - F.col("noise"), F.col("typical_n")))
    weight = F.when(F.col("noise").isNotNull(), F.try_divide(F.col("n") * spread, F.col("n") * spread + F.col("noise")))
    return varied.where("actual is not null and all_n > 0").select(
        "sensor_id", "actual.hour_start", "actual.mean_speed",
        (F.col("usual") + F.coalesce(weight * (F.col("mean") - F.col("usual")), F.lit(0.0))).alias("forecast_speed"),
    )
