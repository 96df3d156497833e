"""Zones and flows: naming clusters, zone centres, the gold sensor table and the zone OD matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.timefn import minute_index
from odflow.operators.temporal import day_type, daypart_band, daypart_label
from odflow.operators.trips import moving_trips
from odflow.settings import NETWORK_CENTRE, NOISE_ZONE, ZONE_PREFIX

MATRIX_KEYS = ("origin_zone", "origin_lat", "origin_lon", "dest_zone", "dest_lat", "dest_lon")


# Names of up to 13 letters number 2.6e18 zones, more than a table can hold.
MAX_LETTERS = 13


def zone_letters(n: Column) -> Column:
    """Spreadsheet-column letters for a 0-based number: 0 is A, 25 Z, 26 AA, 51 AZ, 52 BA.

    Names of ``L`` letters follow all shorter names, so a number is first reduced by the count
    of shorter names and then written in base 26 with the digits A to Z, padded to ``L``.
    """
    digits_26 = "0123456789ABCDEFGHIJKLMNOP"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    expr = None
    offset = 0
    for length in range(1, MAX_LETTERS + 1):
        size = 26**length
        rest = (n - F.lit(offset)).cast("string")
        word = F.lpad(F.translate(F.conv(rest, 10, 26), digits_26, letters), length, "A")
        cond = n < F.lit(offset + size)
        expr = F.when(cond, word) if expr is None else expr.when(cond, word)
        offset += size
    return expr


def name_zones(labelled: DataFrame) -> DataFrame:
    """Add ``zone``: 'Zone A', 'Zone B', ... by cluster number, and 'Isolated' for all noise."""
    zone = F.when(F.col("cluster_id") < 0, F.lit(NOISE_ZONE)).otherwise(F.concat(F.lit(ZONE_PREFIX), zone_letters(F.col("cluster_id"))))
    return labelled.withColumn("zone", zone)


def zone_centroids(labelled: DataFrame) -> DataFrame:
    """Unweighted mean position and size of each cluster, noise excluded."""
    return (
        labelled.where(F.col("cluster_id") >= 0)
        .groupBy("cluster_id")
        .agg(
            F.avg("lat").alias("centroid_lat"),
            F.avg("lon").alias("centroid_lon"),
            F.count(F.lit(1)).cast("long").alias("n_sensors"),
        )
    )


def sensor_zones(labelled: DataFrame) -> DataFrame:
    """Gold sensor table: position, volume, cluster, zone name and zone centre per sensor.

    A noise sensor's centre is its own position, so noise sensors keep distinct centres though
    they share one name. ``labelled`` has ``sensor_id``, ``lat``, ``lon``, ``volume`` and
    ``cluster_id``.
    """
    cents = zone_centroids(labelled).select("cluster_id", "centroid_lat", "centroid_lon")
    named = name_zones(labelled)
    joined = named.join(cents, "cluster_id", "left")
    return joined.select(
        "sensor_id",
        "lat",
        "lon",
        "volume",
        "cluster_id",
        "zone",
        F.coalesce(F.col("centroid_lat"), F.col("lat")).alias("centroid_lat"),
        F.coalesce(F.col("centroid_lon"), F.col("lon")).alias("centroid_lon"),
    )


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Number of zones, clustered sensors and noise sensors."""
    clustered = F.col("cluster_id") >= 0
    return labelled.agg(
        F.count_distinct(F.when(clustered, F.col("cluster_id"))).cast("long").alias("n_zones"),
        F.count_if(clustered).cast("long").alias("n_clustered"),
        F.count_if(F.col("cluster_id") == -1).cast("long").alias("n_noise"),
    )


def with_end_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """``rows`` with the zone and zone centre of ``origin_sensor`` and ``dest_sensor``; unknown sensors drop out."""
    dim = zones.select("sensor_id", "zone", "centroid_lat", "centroid_lon")
    origin = dim.select(
        F.col("sensor_id").alias("origin_sensor"),
        F.col("zone").alias("origin_zone"),
        F.col("centroid_lat").alias("origin_clat"),
        F.col("centroid_lon").alias("origin_clon"),
    )
    dest = dim.select(
        F.col("sensor_id").alias("dest_sensor"),
        F.col("zone").alias("dest_zone"),
        F.col("centroid_lat").alias("dest_clat"),
        F.col("centroid_lon").alias("dest_clon"),
    )
    return rows.join(origin, "origin_sensor").join(dest, "dest_sensor")


def attach_zones(trips: DataFrame, zones: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each trip with the zone and zone centre of both end sensors; unknown sensors drop out.

    ``zones`` is the gold sensor table, one row per sensor. Spark broadcasts it if it is small in bytes;
    otherwise both joins shuffle and adaptive execution splits the partitions of very busy sensors. Trip columns named in
    ``carry`` follow at the end.
    """
    attached = with_end_zones(trips.select("trip_id", "duration_min", "origin_sensor", "dest_sensor", *carry), zones)
    return attached.select(
        "trip_id",
        "duration_min",
        "origin_sensor",
        "origin_zone",
        "origin_clat",
        "origin_clon",
        "dest_sensor",
        "dest_zone",
        "dest_clat",
        "dest_clon",
        *carry,
    )


def zone_od_matrix(trips: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips and mean duration between zones, from moving trips and the gold sensor table.

    One row per distinct (origin zone, origin centre, destination zone, destination centre);
    trips between two sensors of one zone stay as a row from the zone to itself. No vehicle or
    trip id is carried. Aggregation is partial per map task, so it ships at most one row per
    zone pair and task. With ``by`` (trip columns), the matrix is split by those columns, which
    come first.
    """
    attached = attach_zones(moving_trips(trips), zones, carry=by)
    return attached.groupBy(
        *[F.col(c) for c in by],
        F.col("origin_zone"),
        F.col("origin_clat").alias("origin_lat"),
        F.col("origin_clon").alias("origin_lon"),
        F.col("dest_zone"),
        F.col("dest_clat").alias("dest_lat"),
        F.col("dest_clon").alias("dest_lon"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.avg("duration_min").alias("avg_duration_min"),
    )


def sensor_pair_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips and their summed duration per pair of end sensors and values of ``by``.

    This small table is all that corridor rankings and zone matrices need, so zones can change without
    another pass over the trips.
    """
    return trips.groupBy(*by, "origin_sensor", "dest_sensor").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"), F.sum("duration_min").cast("long").alias("total_min")
    )


def matrix_of_pairs(pairs: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`zone_od_matrix`, from the counts of :func:`sensor_pair_counts`."""
    ends = [F.col(f"{side}_{have}").alias(f"{side}_{name}") for side in ("origin", "dest") for have, name in (("zone", "zone"), ("clat", "lat"), ("clon", "lon"))]
    return (
        with_end_zones(moving_trips(pairs), zones).groupBy(*by, *ends)
        .agg(F.sum("n_trips").cast("long").alias("n_trips"), (F.sum("total_min") / F.sum("n_trips")).alias("avg_duration_min"))
    )


def radius_figures(labelled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per ``radius_m``: zones, noise sensors, the largest zone, and the share of trips between zones.

    ``labelled`` holds the sensors once for each radius; ``pairs`` the counted trips, which do not depend on it.
    """
    named = name_zones(labelled)
    sizes = labelled.groupBy("radius_m", "cluster_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    in_zone = F.col("cluster_id") >= 0
    zoned = sizes.groupBy("radius_m").agg(
        F.count_if(in_zone).cast("long").alias("n_zones"),
        F.coalesce(F.sum(F.when(~in_zone, F.col("n"))), F.lit(0)).cast("long").alias("n_noise"),
        F.coalesce(F.max(F.when(in_zone, F.col("n"))), F.lit(0)).cast("long").alias("largest_zone"),
    )
    end = lambda side: named.select("radius_m", F.col("sensor_id").alias(f"{side}_sensor"), F.col("zone").alias(f"{side}_zone"))
    between = F.when(F.col("origin_zone") != F.col("dest_zone"), F.col("n_trips")).otherwise(0)
    flows = (
        moving_trips(pairs).join(end("origin"), "origin_sensor").join(end("dest"), ["radius_m", "dest_sensor"])
        .groupBy("radius_m").agg((F.sum(between) * 100.0 / F.sum("n_trips")).alias("pct_inter_zone"))
    )
    return zoned.join(flows, "radius_m", "left")


def zone_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Departures and arrivals of moving trips per zone, zone centre and six-hour band.

    A trip departs in the band of its start and arrives in that of its end, which can be the next one.
    """
    banded = moving_trips(trips).withColumns({"_out": daypart_band(F.col("start_ts")), "_in": daypart_band(F.col("end_ts"))})
    end = lambda side, band, leaves: F.struct(
        F.col(f"{side}_zone").alias("zone"), F.col(f"{side}_clat").alias("lat"), F.col(f"{side}_clon").alias("lon"), F.col(band).alias("band"), F.lit(leaves).alias("leaves")
    )
    ends = attach_zones(banded, zones, carry=["_out", "_in"]).select(F.inline(F.array(end("origin", "_out", 1), end("dest", "_in", 0))))
    counted = ends.groupBy("zone", "lat", "lon", "band").agg(
        F.sum("leaves").cast("long").alias("n_departures"), F.sum(1 - F.col("leaves")).cast("long").alias("n_arrivals")
    )
    return counted.select(
        "zone", "lat", "lon", "band", daypart_label(F.col("band")).alias("band_label"), "n_departures", "n_arrivals",
        (F.col("n_departures") - F.col("n_arrivals")).alias("net_departures"),
    )


def zone_stays(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Stays per zone and six-hour band of arrival, with their exact median length in minutes.

    A stay lies between two successive trips of a vehicle when the first ends and the second starts in one zone. A
    zone is its name with its centre, so sensors outside all groups stay apart. Successive trips are found before
    sensors without a zone drop out. A vehicle has at most one trip for every 45 minutes of the data, whatever its traffic.
    """
    order = Window.partitionBy("vehicle_id").orderBy("start_ts")
    between = trips.select(
        F.col("dest_sensor").alias("origin_sensor"), F.lead("origin_sensor").over(order).alias("dest_sensor"),
        daypart_band(F.col("end_ts")).alias("band"),
        (minute_index(F.lead("start_ts").over(order)) - minute_index(F.col("end_ts"))).alias("minutes"),
    )
    same_zone = (F.col("origin_zone") == F.col("dest_zone")) & (F.col("origin_clat") == F.col("dest_clat")) & (F.col("origin_clon") == F.col("dest_clon"))
    return (
        with_end_zones(between.where("dest_sensor is not null"), zones).where(same_zone)
        .groupBy(F.col("origin_zone").alias("zone"), F.col("origin_clat").alias("lat"), F.col("origin_clon").alias("lon"), "band")
        .agg(F.count(F.lit(1)).alias("n_stays"), F.percentile("minutes", F.lit(0.5)).alias("median_min"))
    )


def od_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Moving trips and their distinct vehicles by zone names, day type and six-hour band, with every subtotal.

    A NULL stands for all values of its column. Trips are first counted per vehicle and combination of values, so
    a plate with very many trips brings few rows to the sixteen groupings. Within them, rows meet by vehicle before
    they meet by values, which spreads the grand total over all tasks.
    """
    dims = ["origin_zone", "dest_zone", "day_type", "band"]
    when = {"day_type": day_type(F.col("start_ts")), "band": daypart_band(F.col("start_ts"))}
    attached = attach_zones(moving_trips(trips).withColumns(when), zones, carry=["vehicle_id", "day_type", "band"])
    counted = attached.groupBy("vehicle_id", *dims).agg(F.count(F.lit(1)).alias("n"))
    return counted.cube(*dims).agg(F.sum("n").alias("n_trips"), F.count_distinct("vehicle_id").alias("n_vehicles")).where("n_trips > 0")


def inter_zone_flows(matrix: DataFrame) -> DataFrame:
    """Matrix rows between differently named zones; noise-to-noise and same-zone rows drop out."""
    return matrix.where(F.col("origin_zone") != F.col("dest_zone"))


def top_zone_corridors(matrix: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest flows between differently named zones, ties by the key columns."""
    order = [F.col("n_trips").desc(), *[F.col(c).asc() for c in MATRIX_KEYS]]
    top = inter_zone_flows(matrix).orderBy(*order).limit(k)
    # The limit bounds the window below to k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *matrix.columns)


def zone_nodes(zones: DataFrame) -> DataFrame:
    """Map nodes: each real zone at its centre, plus the mean position of all sensors."""
    real = (
        zones.where(F.col("cluster_id") >= 0)
        .groupBy("zone")
        .agg(F.min("centroid_lat").alias("lat"), F.min("centroid_lon").alias("lon"))
        .withColumn("is_centre", F.lit(False))
    )
    centre = zones.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).select(
        F.lit(NETWORK_CENTRE).alias("zone"), "lat", "lon", F.lit(True).alias("is_centre")
    )
    return real.unionByName(centre)


def flow_edges(matrix: DataFrame) -> DataFrame:
    """Map edges: flows between two different real zones, with a drawing weight.

    ``weight = max(2, 12 * n_trips / max_volume)`` where ``max_volume`` is the largest row of the
    whole matrix, taken before same-zone and noise rows are dropped. The maximum is a scalar
    subquery, evaluated once.
    """
    max_volume = matrix.agg(F.max("n_trips")).scalar()
    kept = matrix.where(
        (F.col("origin_zone") != F.col("dest_zone")) & (F.col("origin_zone") != NOISE_ZONE) & (F.col("dest_zone") != NOISE_ZONE)
    )
    weight = F.greatest(F.lit(2.0), F.lit(12.0) * F.col("n_trips") / max_volume)
    return kept.select(*MATRIX_KEYS, "n_trips", "avg_duration_min", weight.cast("double").alias("weight"))


def map_elements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges in one table of drawable elements."""
    node_rows = nodes.select(
        F.lit("node").alias("kind"),
        F.col("zone").alias("name"),
        "lat",
        "lon",
        F.lit(None).cast("double").alias("to_lat"),
        F.lit(None).cast("double").alias("to_lon"),
        F.lit(None).cast("long").alias("volume"),
        F.lit(None).cast("double").alias("weight"),
    )
    edge_rows = edges.select(
        F.lit("edge").alias("kind"),
        F.concat(F.col("origin_zone"), F.lit("->"), F.col("dest_zone")).alias("name"),
        F.col("origin_lat").alias("lat"),
        F.col("origin_lon").alias("lon"),
        F.col("dest_lat").alias("to_lat"),
        F.col("dest_lon").alias("to_lon"),
        F.col("n_trips").alias("volume"),
        "weight",
    )
    return node_rows.unionByName(edge_rows)
