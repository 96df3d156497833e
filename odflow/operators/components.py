"""Connected components of an edge table, in rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import RoundTables


def edge_components(edges: DataFrame) -> DataFrame:
    """Label every end of an edge with the smallest id of its connected component.

    ``edges`` has ``src`` and ``dst`` of one orderable type; direction, repeats and loops do not
    matter, and rows with a null end are left out. Returns ``(id, label)`` for each id that
    has an edge to another id.

    Edges are kept as (larger id, smaller id). A round first moves each edge's lower end to that
    end's own smallest neighbour, then links all lower neighbours of an id to the smallest of
    them. Both steps keep components as they are and only lower labels, and long chains fold
    up by a constant factor a round. The job ends when every id points straight at an id that
    points nowhere, which is then the smallest of its component; there is no limit on rounds.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    links = rounds.save(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("label"))
        .distinct()
    )
    while not _settled(links):
        low = links.groupBy(F.col("id").alias("label")).agg(F.min("label").alias("_low"))
        links = rounds.save(
            links.join(low, "label", "left").select("id", F.coalesce("_low", "label").alias("label")).distinct()
        )
        low = links.groupBy("id").agg(F.min("label").alias("_low"))
        ends = F.when(F.col("label") == F.col("_low"), F.array("id")).otherwise(F.array("id", "label"))
        links = rounds.save(
            links.join(low, "id").select(F.explode(ends).alias("id"), F.col("_low").alias("label")).distinct()
        )
    return links


def _settled(links: DataFrame) -> bool:
    """Whether each id has one label and no label is itself an id with a label."""
    ends = links.select(
        F.explode(F.array(F.struct(F.col("id"), F.lit(1).alias("up")), F.struct(F.col("label").alias("id"), F.lit(0).alias("up")))).alias("e")
    )
    seen = ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return seen.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0))).isEmpty()
