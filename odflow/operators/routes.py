"""Sensor sequences that many vehicles share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.ranking import sequential_index
from odflow.session import RoundTables

TRIP = ["vehicle_id", "trip_seq"]


def frequent_routes(passages: DataFrame, min_vehicles: int = 5, min_pct: float = 0.1) -> DataFrame:
    """Routes of three or more sensors that enough vehicles follow, from ``passages (vehicle_id, trip_seq, ts, sensor_id)``.

    A trip follows a route when it passes the route's sensors in that order, with others between them or not. A route
    counts from ``min_vehicles`` vehicles on, if they are ``min_pct`` percent of those that passed its first sensor.
    Returns ``(route, n_sensors, n_vehicles, pct_of_first)``.

    Dropping a route's last sensor never loses a vehicle, so each round adds one sensor to the routes that the round
    before kept. Per trip and route only the earliest place where the route can end is held.

    A plate that stands for many vehicles passes every sensor in every order. Of any ``min_vehicles`` vehicles, one is
    not among the ``min_vehicles - 1`` with the widest trips. So those few never propose a
    route; they are only asked about the routes that others took.

    The rounds carry a row per trip and route, so vehicles and sensors go by number in them, sensors in the order of
    their ids.
    """
    tables = RoundTables(passages.sparkSession, "routes")
    passages = tables.keep(passages.select(*TRIP, "ts", "sensor_id").distinct())
    vehicles = tables.keep(sequential_index(passages.select("vehicle_id").distinct(), ["vehicle_id"], "vehicle"))
    sensors = tables.keep(sequential_index(passages.select("sensor_id").distinct(), ["sensor_id"], "sensor"))
    passages = passages.join(vehicles, "vehicle_id").join(sensors, "sensor_id").select(
        F.col("vehicle").alias("vehicle_id"), "trip_seq", "ts", F.col("sensor").cast("int").alias("sensor_id")
    )
    passages = tables.keep(passages.select(*TRIP, "sensor_id", F.struct("ts", "sensor_id").alias("at")))
    stops = passages.groupBy(*TRIP, "sensor_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    widest = (
        stops.groupBy(*TRIP).count().groupBy("vehicle_id").agg(F.max("count").alias("width"))
        .orderBy(F.desc("width"), "vehicle_id").limit(min_vehicles - 1).select("vehicle_id", F.lit(True).alias("wide"))
    )
    stops = tables.keep(stops.join(widest, "vehicle_id", "left").fillna(False, ["wide"]))
    again = tables.keep(passages.join(stops.where("first < last").select(*TRIP, "sensor_id", "first"), [*TRIP, "sensor_id"]).where("at > first").drop("first"))
    passed = tables.keep(stops.groupBy(F.col("sensor_id").alias("start")).agg(F.count_distinct("vehicle_id").alias("n_first")))

    found = []
    ends = stops.select(*TRIP, "wide", F.array("sensor_id").alias("route"), F.col("first").alias("end"))
    while True:
        onward = stops.drop("wide")
        proposed = ends.where("not wide").join(onward, TRIP).where("last > end and sensor_id != end.sensor_id")
        asked = ends.where("wide").join(proposed.select("route", "sensor_id").distinct(), "route").join(onward, [*TRIP, "sensor_id"]).where("last > end")
        longer = tables.save(proposed.unionByName(asked).withColumn("route", F.concat("route", F.array("sensor_id"))))
        counts = longer.groupBy("route").agg(F.count_distinct("vehicle_id").alias("n_vehicles"))
        shares = counts.join(passed, F.col("route")[0] == F.col("start")).withColumn("pct_of_first", F.col("n_vehicles") * 100.0 / F.col("n_first"))
        kept = tables.keep(shares.where((F.col("n_vehicles") >= min_vehicles) & (F.col("pct_of_first") >= min_pct)).select("route", "n_vehicles", "pct_of_first"))
        found.append(kept)
        if kept.isEmpty():
            break
        ends = tables.save(_earliest_ends(longer.join(kept.select("route"), "route", "left_semi"), again))
    routes = reduce(DataFrame.unionByName, found).where(F.size("route") >= 3)
    passed_by = routes.select("*", F.posexplode("route").alias("place", "sensor")).join(sensors, "sensor")
    named = passed_by.groupBy("route", "n_vehicles", "pct_of_first").agg(F.sort_array(F.collect_list(F.struct("place", "sensor_id")))["sensor_id"].alias("ids"))
    return named.select(F.array_join("ids", "->").alias("route"), F.size("ids").alias("n_sensors"), "n_vehicles", "pct_of_first")


def _earliest_ends(longer: DataFrame, again: DataFrame) -> DataFrame:
    """For each trip and route, when the trip first passes the route's new last sensor after the old one.

    That is mostly the first passage of the sensor. Where it came too early, the next of the trip's
    further passages ``again`` is found by going through both in time order, latest first.
    """
    columns = [*TRIP, "wide", "route"]
    direct = longer.where("first > end").select(*columns, F.col("first").alias("end"))
    late = longer.where("first <= end").select(*columns, "sensor_id", F.col("end").alias("at"))
    backwards = Window.partitionBy(*TRIP, "sensor_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = late.unionByName(again.withColumn("passed", F.col("at")), allowMissingColumns=True)
    following = both.withColumn("end", F.last("passed", ignorenulls=True).over(backwards)).where("route is not null")
    return direct.unionByName(following.select(*columns, "end"))
