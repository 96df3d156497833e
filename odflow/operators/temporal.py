"""Time-of-day and category volumes of trips and pings.

Times are wall clock without zone, so hours, weekdays and hour buckets do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.timefn import clock_seconds, hour_start, minute_index, minute_start

# Six-hour bands of the day, by start hour, in order from midnight.
DAYPART_LABELS = ("overnight", "morning", "afternoon", "evening")


def daypart_band(ts: Column) -> Column:
    """The six-hour band of a time's hour: 0 overnight, 1 morning, 2 afternoon, 3 evening."""
    return F.floor(F.hour(ts) / 6).cast("int")


def daypart_label(band: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DAYPART_LABELS]), band + 1)


def trips_by_daypart(trips: DataFrame) -> DataFrame:
    """Trips per six-hour band of their start hour: 0 overnight, 1 morning, 2 afternoon, 3 evening."""
    band = daypart_band(F.col("start_ts"))
    label = daypart_label(F.col("band"))
    counts = trips.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("long").alias("n_trips"))
    return counts.select("band", label.alias("band_label"), "n_trips")


def day_type(ts: Column) -> Column:
    """'weekend' on Saturday and Sunday, else 'weekday'; ``dayofweek`` numbers Sunday 1 and Saturday 7."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def trips_by_day_type(trips: DataFrame) -> DataFrame:
    """Trips starting on Saturday or Sunday against other days, with shares of all trips.

    The share's total is a window over the grouped result, which has at most two rows.
    """
    counts = trips.groupBy(day_type(F.col("start_ts")).alias("day_type")).agg(F.count(F.lit(1)).cast("long").alias("n_trips"))
    total = F.sum("n_trips").over(Window.partitionBy())
    return counts.select("day_type", "n_trips", (F.col("n_trips") * 100.0 / total).alias("pct_trips"))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per calendar hour of start; hours without a start are absent."""
    return trips.groupBy(hour_start(F.col("start_ts")).alias("hour_start")).agg(F.count(F.lit(1)).cast("long").alias("n_trips"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Trips under way in each minute, from the minute of their start to that of their end, and each date's peak.

    A trip counts from its first minute on and stops counting after its last one. These changes are added up per minute,
    so what follows holds at most a row for each minute of the data, whatever the traffic. They are summed within
    each date, and a date starts with the sum of all dates before. Minutes without a change keep the count.
    """
    ends = F.array(
        F.struct(minute_index(F.col("start_ts")).alias("m"), F.lit(1).alias("change")),
        F.struct((minute_index(F.col("end_ts")) + 1).alias("m"), F.lit(-1).alias("change")),
    )
    changes = trips.select(F.inline(ends)).groupBy("m").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("m") / 1440))
    # One row per date: these windows are bounded by the length of the data, not by its traffic.
    in_order = Window.orderBy("day")
    days = changes.groupBy("day").agg(F.sum("change").alias("total"), F.min("m").alias("first")).select(
        "day", (F.sum("total").over(in_order) - F.col("total")).alias("before"), F.lead("first").over(in_order).alias("next_day")
    )
    within = Window.partitionBy("day").orderBy("m")
    levels = changes.withColumns({"so_far": F.sum("change").over(within), "next": F.lead("m").over(within)}).join(days, "day").select(
        "m", (F.col("before") + F.col("so_far")).alias("n_trips"), F.coalesce("next", "next_day").alias("next")
    )
    minutes = levels.where("n_trips > 0").select(F.explode(F.sequence("m", F.col("next") - 1)).alias("m"), "n_trips")
    busiest = Window.partitionBy(F.floor(F.col("m") / 1440)).orderBy(F.desc("n_trips"), "m")
    return minutes.select(minute_start(F.col("m")).alias("minute"), "n_trips", (F.row_number().over(busiest) == 1).alias("is_day_peak"))


def temporal_views(daypart: DataFrame, day_type: DataFrame, hourly: DataFrame) -> DataFrame:
    """The three time views as one table of (view, bucket, n_trips)."""
    return (
        daypart.select(F.lit("daypart").alias("view"), F.col("band_label").alias("bucket"), "n_trips")
        .unionByName(day_type.select(F.lit("day_type").alias("view"), F.col("day_type").alias("bucket"), "n_trips"))
        .unionByName(
            hourly.select(F.lit("hour").alias("view"), F.concat(F.substring(F.col("hour_start").cast("string"), 1, 14), F.lit("00")).alias("bucket"), "n_trips")
        )
    )


def sensor_hourly_volume(pings: DataFrame) -> DataFrame:
    """Pings and distinct plates per sensor and calendar hour, over every ping with a time.

    Hours without a ping at a sensor are absent; NULL plates are not counted as a plate. The
    grouping key includes the hour, so a very busy sensor spreads over all of its hours.
    """
    return (
        pings.where(F.col("ts").isNotNull())
        .groupBy("sensor_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_pings"),
            F.count_distinct("vehicle_id").cast("long").alias("n_vehicles"),
        )
    )


def sensor_gaps(pings: DataFrame, k: int = 10) -> DataFrame:
    """Each sensor's ``k`` longest silences between successive distinct ping times, longest first.

    Silences are found within each date, and then between the last time of one date and the first of the next, so
    that a busy sensor spreads over its dates. Equal silences rank by their start.
    """
    day = ["sensor_id", "day"]
    times = pings.where(F.col("ts").isNotNull()).select("sensor_id", F.to_date("ts").alias("day"), F.col("ts").alias("to_ts")).distinct()
    within = times.withColumn("from_ts", F.lag("to_ts").over(Window.partitionBy(*day).orderBy("to_ts")))
    days = times.groupBy(*day).agg(F.min("to_ts").alias("to_ts"), F.max("to_ts").alias("last"))
    overnight = days.withColumn("from_ts", F.lag("last").over(Window.partitionBy("sensor_id").orderBy("day"))).drop("last")
    silences = within.unionByName(overnight).where("from_ts is not null").withColumn(
        "silence_s", clock_seconds(F.col("to_ts")) - clock_seconds(F.col("from_ts"))
    )
    # Spark keeps only each task's k longest silences of a sensor before it brings them together.
    longest = Window.partitionBy("sensor_id").orderBy(F.desc("silence_s"), "from_ts")
    ranked = silences.withColumn("rank", F.row_number().over(longest)).where(F.col("rank") <= k)
    return ranked.select("sensor_id", "rank", "from_ts", "to_ts", "silence_s")


def pings_by_direction(pings: DataFrame) -> DataFrame:
    """Pings per traffic direction, exact text, NULL as its own row."""
    return pings.groupBy("direction").agg(F.count(F.lit(1)).cast("long").alias("n_pings"))
