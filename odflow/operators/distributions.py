"""Distribution summaries of one numeric column over all rows: histogram, density, box plot, quantiles.

Range and spread figures (minimum, maximum, standard deviation, quartiles) are scalar
subqueries, each computed once; the per-value work is grouped first, so repeated values cost
one row each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())


def value_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from minimum to maximum; the last bin is closed and holds the maximum.

    Value ``x`` falls in bin ``min(bins, floor((x - lo) / w) + 1)`` with ``w = (hi - lo) / bins``.
    Every bin appears, empty ones with 0. A constant column gives one bin holding every value; a
    column without values gives no rows.
    """
    vals = _values(df, col)
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.when(hi > lo, F.least(F.lit(bins).cast("long"), F.floor((F.col("x") - lo) / width) + 1)).otherwise(F.lit(1).cast("long"))
    counts = vals.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(lo.isNotNull() & ((hi > lo) | (F.col("bin") == 1)))
    return grid.join(counts, "bin", "left").select(
        "bin",
        F.when(hi > lo, lo + (F.col("bin") - 1) * width).otherwise(lo).alias("bin_lo"),
        F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def value_density(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` equally spaced points from minimum to maximum.

    Bandwidth follows Scott's rule, ``h = s * n^(-1/5)`` with the sample standard deviation.
    Each distinct value contributes to every grid point with its count as weight; the grid is
    generated per distinct value and summed per point, so no join is needed. No rows when
    ``n < 2`` or the values are all equal.
    """
    vals = _values(df, col)
    stats = vals.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(grid - 1))
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    spread = distinct.select("x", "w", F.posexplode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i", "_i")).drop("_i")
    g = lo + F.col("i") * step
    contrib = F.col("w") * F.exp(-0.5 * F.pow((g - F.col("x")) / h, 2))
    summed = spread.where((n >= 2) & (s > 0)).groupBy("i").agg(F.sum(contrib).alias("_k"))
    norm = n * h * F.lit(math.sqrt(2.0 * math.pi))
    return summed.select(
        (F.col("i") + 1).cast("int").alias("point_no"),
        (lo + F.col("i") * step).alias(col),
        (F.col("_k") / norm).alias("density"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of several numeric columns, interpolated linearly at ``p * (n - 1)``.

    Returns ``(column_name, p, value)``. No task holds all distinct values of a column:

    1. values are counted per (column, value), combined map-side;
    2. the distinct values are range-partitioned and sorted, and a running count is taken
       inside each partition (an Arrow batch function that walks the sorted partition);
    3. a table with one row per partition and column turns those into global ranks;
    4. the rows holding the two ranks around each position are picked and interpolated.

    The sorted counts are checkpointed so that the running counts and the rank offsets come
    from one and the same partitioning, also when a task is re-run.
    """
    from pyspark import TaskContext

    from odflow.session import shared_dir

    shared_dir(df.sparkSession)
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]))
    ).where(F.col("x").isNotNull())
    counted = stacked.groupBy("column_name", "x").agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    ordered = counted.repartitionByRange("column_name", "x").sortWithinPartitions("column_name", "x")

    def running(batches):
        part = TaskContext.get().partitionId()
        carry: dict = {}
        for pdf in batches:
            base = pdf["column_name"].map(carry).fillna(0).astype("int64")
            upto = pdf.groupby("column_name", sort=False)["cnt"].cumsum() + base
            last = upto.groupby(pdf["column_name"], sort=False).last()
            carry.update(last.to_dict())
            yield pdf.assign(part=part, upto=upto.astype("int64"))

    local = ordered.mapInPandas(running, "column_name string, x double, cnt long, part int, upto long").checkpoint(eager=True)
    totals = local.groupBy("part", "column_name").agg(F.max("upto").alias("_tot"))
    w = Window.partitionBy("column_name").orderBy("part")
    # One row per partition and column: these windows are bounded by the partition count.
    offsets = totals.select(
        "part",
        "column_name",
        F.coalesce(F.sum("_tot").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy("column_name")).alias("n"),
    )
    ranked = local.join(F.broadcast(offsets), ["part", "column_name"]).select(
        "column_name",
        "x",
        (F.col("_off") + F.col("upto") - F.col("cnt")).alias("_before"),
        (F.col("_off") + F.col("upto")).alias("_after"),
    )
    pos = F.col("p") * (F.col("n") - 1)
    targets = (
        offsets.select("column_name", "n")
        .distinct()
        .select("column_name", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .select("column_name", "p", pos.alias("_pos"), F.floor(pos).cast("long").alias("_lo"), F.ceil(pos).cast("long").alias("_hi"))
    )
    at_lo = (F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_after"))
    at_hi = (F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_after"))
    picked = ranked.join(F.broadcast(targets), "column_name").where(at_lo | at_hi)
    ends = picked.groupBy("column_name", "p", "_pos", "_lo", "_hi").agg(
        F.max(F.when(at_lo, F.col("x"))).alias("_vlo"), F.max(F.when(at_hi, F.col("x"))).alias("_vhi")
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi")
    )
    return ends.select("column_name", "p", value.alias("value"))


def boxplot_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts for a box plot.

    Quartiles are exact (linear interpolation); fences lie ``k`` interquartile ranges outside
    the box; whiskers are the furthest values within the fences; outliers are counted beyond.
    """
    vals = _values(df, col)
    quartiles = exact_quantiles(vals, ["x"], (0.25, 0.5, 0.75)).agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3"))])
    quartiles = quartiles.checkpoint(eager=True)
    q1, med, q3 = (quartiles.select(n).scalar() for n in ("q1", "q2", "q3"))
    iqr = q3 - q1
    low_fence = q1 - F.lit(k) * iqr
    high_fence = q3 + F.lit(k) * iqr
    x = F.col("x")
    figures = vals.agg(
        F.min(F.when(x >= low_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= high_fence, x)).alias("whisker_high"),
        F.count_if(x < low_fence).cast("long").alias("n_low_outliers"),
        F.count_if(x > high_fence).cast("long").alias("n_high_outliers"),
    )
    return figures.select(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        "whisker_low",
        "whisker_high",
        "n_low_outliers",
        "n_high_outliers",
    )


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact non-null count and approximate quantiles that are values of the column.

    Greenwald-Khanna sketches are merged map-side; with the default accuracy the rank error is
    at most ``1 / accuracy`` of the count.
    """
    c = F.col(col)
    qs = F.percentile_approx(c, list(probs), accuracy)
    wide = df.where(c.isNotNull()).agg(F.count(c).cast("long").alias("n"), qs.alias("_q"))
    return wide.select("n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
