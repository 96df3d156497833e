"""Shortest travel times over the road links that vehicles were seen to use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import RoundTables


def fastest_paths(links: DataFrame) -> DataFrame:
    """Least travel time between any two sensors joined by a chain of ``links (from_sensor, to_sensor, seconds)``.

    Returns ``(from_sensor, to_sensor, fastest_s, n_links, direct_s)``: of the fastest paths, ``n_links`` is that of the
    one with fewest links. Each round lengthens by one link the paths that the round before found or improved, and
    keeps the best of each pair; it ends when nothing improves. So there are as many rounds as the longest
    of these paths has links, and a pair is only looked at again when it got faster.
    """
    tables = RoundTables(links.sparkSession, "paths")
    links = tables.keep(links.where("from_sensor != to_sensor"))
    step = links.select(F.col("from_sensor").alias("to_sensor"), F.col("to_sensor").alias("_next"), F.col("seconds").alias("_more"))
    best = tables.save(links.select("from_sensor", "to_sensor", F.struct(F.col("seconds").alias("s"), F.lit(1).alias("n"), F.lit(True).alias("new")).alias("path")))
    while not best.where("path.new").isEmpty():
        longer = best.where("path.new").join(step, "to_sensor").where("from_sensor != _next").select(
            "from_sensor", F.col("_next").alias("to_sensor"), F.struct((F.col("path.s") + F.col("_more")).alias("s"), (F.col("path.n") + 1).alias("n"), F.lit(True).alias("new")).alias("path")
        )
        known = best.withColumn("path", F.col("path").withField("new", F.lit(False)))
        # Of equal paths the known one, whose flag sorts first, stays.
        best = tables.save(known.unionByName(longer).groupBy("from_sensor", "to_sensor").agg(F.min("path").alias("path")))
    direct = links.withColumnRenamed("seconds", "direct_s")
    return best.join(direct, ["from_sensor", "to_sensor"], "left").select("from_sensor", "to_sensor", F.col("path.s").alias("fastest_s"), F.col("path.n").alias("n_links"), "direct_s")
