"""When a sensor's daily volume changed its level."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DATES = 7
_TIE = 1e-9


def split_levels(volumes: list[int], min_dates: int = MIN_DATES) -> list[int]:
    """First positions of the levels into which a series splits best.

    Of all splits into levels of at least ``min_dates`` values, the best has the least n ln(R / n) + 2 s ln(n), where R sums the
    squared differences from the levels' means and s is the number of shifts. Fewer levels win a tie, then the
    earlier first differing shift.
    """
    n = len(volumes)
    sums, squares = ([0, *accumulate(v)] for v in (volumes, [x * x for x in volumes]))
    spread = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        for j in range(i + (min_dates if n >= min_dates else n), n + 1):
            # Whole numbers up to the division, so that equal volumes give exactly zero.
            spread[i, j] = ((j - i) * (squares[j] - squares[i]) - (sums[j] - sums[i]) ** 2) / (j - i)
    score = lambda r, shifts: (n * np.log(r / n) if r > 0 else -np.inf) + 2 * shifts * np.log(n)
    # rest[k][i]: least spread of the values from i on in k + 1 levels.
    rest = [spread[:, n]]
    while len(rest) < n // min_dates:
        rest.append(np.min(spread + rest[-1], axis=1))
    shifts, least = 0, score(rest[0][0], 0)
    for k in range(1, len(rest)):
        if (found := score(rest[k][0], k)) < least - _TIE:
            shifts, least = k, found
    starts, so_far = [0], 0.0
    for k in range(shifts, 0, -1):
        totals = so_far + spread[starts[-1]] + rest[k - 1]
        nxt = next(j for j, total in enumerate(totals) if score(total, shifts) <= least + _TIE)
        so_far += spread[starts[-1], nxt]
        starts.append(nxt)
    return starts


def volume_shifts(pings: DataFrame, min_dates: int = MIN_DATES) -> DataFrame:
    """``(sensor_id, from_date, to_date, mean_pings, change_pct)``: the levels of each sensor's daily number of pings.

    The series runs from a sensor's first to its last date, with 0 where it has no ping. Pings are counted
    per date before a sensor's dates meet in one task, so a group has one row per date, however busy the sensor.
    """

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        series = days.set_index(pd.to_datetime(days["date"]))["n"].sort_index().asfreq("D", fill_value=0)
        starts = split_levels(series.tolist(), min_dates)
        ends = [*starts[1:], len(series)]
        means = [float(series.iloc[i:j].mean()) for i, j in zip(starts, ends)]
        change = [None, *(100 * (b / a - 1) if a else None for a, b in zip(means, means[1:]))]
        dates = series.index.date
        return pd.DataFrame({"sensor_id": days["sensor_id"].iloc[0], "from_date": dates[starts], "to_date": dates[[j - 1 for j in ends]], "mean_pings": means, "change_pct": pd.Series(change, dtype="float64")})

    daily = pings.where("ts is not null").groupBy("sensor_id", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    found = daily.groupBy("sensor_id").applyInPandas(levels, "sensor_id string, from_date date, to_date date, mean_pings double, change_pct double")
    return found.withColumn("change_pct", F.nanvl("change_pct", F.lit(None).cast("double")))
