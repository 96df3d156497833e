"""Models of the flows between zones: scaled to known totals, and explained by volume and distance."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.geo import haversine_km
from odflow.operators.clustering import pairs_in_blocks
from odflow.operators.components import edge_components
from odflow.operators.paths import fastest_paths
from odflow.operators.zones import MATRIX_KEYS
from odflow.session import RoundTables

ORIGIN, DEST = MATRIX_KEYS[:3], MATRIX_KEYS[3:]

# Scalings of origins and destinations between two looks at how far the totals are off, and the share that is accepted.
SCALINGS_PER_ROUND = 5
TOLERANCE = 1e-5


def _without_lost_cells(cells: DataFrame, tables: RoundTables) -> DataFrame:
    """The cells of each week that endless scaling leaves above zero, the others set to zero.

    The counted trips meet the totals. A cell that they leave empty can take trips only if others can make room: from its
    destination back to its origin there must be a way that enters an origin over a counted cell and leaves it
    over any. Zones joined by counted cells reach each other, so only the groups that these form are searched.
    """
    name = lambda side, keys: F.to_json(F.struct(F.lit(side).alias("side"), "week_start", *[F.col(k) for k in keys]))
    cells = tables.keep(cells.withColumns({"_from": name("o", ORIGIN), "_to": name("d", DEST)}))
    groups = tables.keep(edge_components(cells.where("n_trips > 0").select(F.col("_from").alias("src"), F.col("_to").alias("dst"))))
    for end in ("_from", "_to"):
        # The smallest name of a group has no row of its own.
        labels = groups.select(F.col("id").alias(end), F.col("label").alias("_label"))
        cells = cells.join(labels, end, "left").withColumn(f"{end}_group", F.coalesce("_label", end)).drop("_label")
    cells = tables.keep(cells.drop("_from", "_to"))
    ways = cells.where("_from_group != _to_group").select(F.col("_from_group").alias("from_sensor"), F.col("_to_group").alias("to_sensor"), F.lit(0.0).alias("seconds")).distinct()
    back = fastest_paths(ways).select(F.col("from_sensor").alias("_to_group"), F.col("to_sensor").alias("_from_group"), F.lit(True).alias("_back"))
    stays = (F.col("_from_group") == F.col("_to_group")) | F.col("_back").isNotNull()
    return cells.join(back, ["_from_group", "_to_group"], "left").withColumn("est_trips", F.when(stays, F.col("est_trips")).otherwise(0.0)).drop("_from_group", "_to_group", "_back")


def balanced_matrix(weekly: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Each week's flows estimated from its departures and arrivals alone, beside the counted ones.

    ``weekly`` is a zone matrix by ``week_start``. The sum of all weeks is the pattern. For each week, its cells are scaled
    to the week's departures per origin, then to its arrivals per destination, and so on until all departures are met
    within ``tolerance``. Cells that would only vanish after endless scaling are set to zero first. Cells whose origin or destination has no trips in a week have no row in it.

    Cells of a week meet by origin and by destination, so no task holds more than a row or a column of a week's matrix.
    """
    tables = RoundTables(weekly.sparkSession, "balance")
    weekly = tables.keep(weekly.select("week_start", *MATRIX_KEYS, "n_trips"))
    departures = weekly.groupBy("week_start", *ORIGIN).agg(F.sum("n_trips").alias("departures"))
    arrivals = weekly.groupBy("week_start", *DEST).agg(F.sum("n_trips").alias("arrivals"))
    pattern = weekly.groupBy(*MATRIX_KEYS).agg(F.sum("n_trips").cast("double").alias("est_trips"))
    cells = pattern.join(departures, list(ORIGIN)).join(arrivals, ["week_start", *DEST]).join(weekly, ["week_start", *MATRIX_KEYS], "left")
    by_origin, by_dest = Window.partitionBy("week_start", *ORIGIN), Window.partitionBy("week_start", *DEST)
    cells = tables.save(_without_lost_cells(cells, tables))
    off = 1.0
    while off > tolerance:
        for _ in range(SCALINGS_PER_ROUND):
            cells = cells.withColumn("est_trips", F.col("est_trips") * F.col("departures") / F.sum("est_trips").over(by_origin))
            cells = cells.withColumn("est_trips", F.col("est_trips") * F.col("arrivals") / F.sum("est_trips").over(by_dest))
        cells = tables.save(cells)
        sums = cells.groupBy("week_start", *ORIGIN).agg((F.abs(F.sum("est_trips") / F.first("departures") - 1)).alias("off"))
        off = sums.agg(F.max("off")).first()[0] or 0.0
    return cells.select("week_start", *MATRIX_KEYS, F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"), "est_trips")


def expected_flows(matrix: DataFrame) -> DataFrame:
    """Trips between zones against what the zones' volumes and their distance let expect.

    A zone is its name with its centre, so isolated sensors are zones of their own. For every ordered pair of different
    zones with departures at the one, arrivals at the other and some distance between their centres, ``expected_trips``
    is exp(a + b ln(departures) + c ln(arrivals) + g ln(distance)), fitted over all pairs by Poisson regression. Pairs
    without a trip take part. Without any trip the expected figures are NULL.
    """
    tables = RoundTables(matrix.sparkSession, "flows")
    differ = F.struct(*ORIGIN) != F.struct(*[F.col(d).alias(o) for o, d in zip(ORIGIN, DEST)])
    flows = tables.keep(matrix.where(differ).select(*MATRIX_KEYS, "n_trips"))
    origins = flows.groupBy(*ORIGIN).agg(F.sum("n_trips").alias("departures"))
    dests = flows.groupBy(*DEST).agg(F.sum("n_trips").alias("arrivals"))
    distance = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    pairs = (
        pairs_in_blocks(origins, dests, "origin_zone", "dest_zone", origins.count())
        .where(differ).withColumn("distance_km", distance).where("distance_km > 0")
        .join(flows, list(MATRIX_KEYS), "left").withColumn("n_trips", F.coalesce("n_trips", F.lit(0)).cast("long"))
        .withColumns({"_o": F.ln("departures"), "_d": F.ln("arrivals"), "_km": F.ln("distance_km")})
    )
    pairs = tables.keep(pairs)
    expected = F.lit(None).cast("double")
    most = pairs.agg(F.max("n_trips")).first()[0]
    if most:
        # Busy pairs among many without a trip make the fit's first steps overshoot until its figures overflow. As shares
        # of the busiest pair the trips lie close together, and only the intercept differs.
        # Steps shrink quadratically: after one of 1e-9, only rounding is left, which may never fall below 1e-12.
        shares = pairs.withColumn("share", F.col("n_trips") / F.lit(most))
        model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="share", maxIter=100, tol=1e-9)
        fit = model.fit(VectorAssembler(inputCols=["_o", "_d", "_km"], outputCol="features").transform(shares))
        b, c, g = map(float, fit.coefficients)
        expected = F.exp(F.lit(fit.intercept + math.log(most)) + b * F.col("_o") + c * F.col("_d") + g * F.col("_km"))
    return pairs.select(*MATRIX_KEYS, "distance_km", "n_trips", expected.alias("expected_trips")).withColumn("ratio", F.try_divide("n_trips", "expected_trips"))
