"""Global numbering of rows.

``sequential_index`` numbers rows in a total order without a window over one partition: Spark
range-partitions and sorts the rows, each row gets its position inside its partition, and a
small per-partition count table (one row per partition, so its size is bounded by the
partition count, not by the data) turns those into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def sequential_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``, which must be a total order.

    The sorted rows are checkpointed before numbering so that both uses of them (the counts
    and the numbering) see one and the same partitioning, also if a task is re-run.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    with_part = ordered.withColumn("_part", part).withColumn("_local", local)
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off")
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_mid", "_part", "_local", "_off")
    )
