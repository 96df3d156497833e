"""Trip segmentation: cut each vehicle's pings into trips at long silences.

A trip is the longest run of a vehicle's pings in which no gap exceeds the threshold. Gaps
count minute boundaries crossed (see :func:`odflow.functions.minute_index`), so a new trip can
only start at the first ping of a minute. That allows a two-level plan that holds up when one
plate (for example the placeholder written when a plate was not read) carries a large share of
all rows:

1. Pings are reduced to one row per ``(vehicle, minute)``: ping count, first and last ping. The
   aggregation is partial on the map side, so even a very hot plate ships at most one row per
   minute from each map task.
2. The per-vehicle window (previous minute, start flags, running trip number) runs over those
   minute rows. A vehicle can have at most one row per minute of the time span, however many
   pings it has.
3. Trips are aggregates of minute rows grouped by ``(vehicle, trip number)``; that grouping is
   clustered by vehicle already, so it reuses the window's exchange.

Ping-level outputs join the minute rows back on ``(vehicle, minute)``, a key that spreads a hot
plate over all its minutes.

Within a vehicle, pings are ordered by ``(ts, sensor_id, lat, lon)`` with NULLs lowest; a
trip's origin is its first ping in that order and its destination its last, each taken from one
single ping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.geo import haversine_km
from odflow.functions.timefn import minute_index, ntz_literal, week_start
from odflow.settings import GAP_MIN, PERIOD_END, PERIOD_START, SWEEP_GAPS

PING_ORDER = ("ts", "sensor_id", "lat", "lon")

TRIP_COLUMNS = (
    "trip_id",
    "vehicle_id",
    "start_ts",
    "end_ts",
    "duration_min",
    "n_pings",
    "origin_sensor",
    "origin_lat",
    "origin_lon",
    "dest_sensor",
    "dest_lat",
    "dest_lon",
)


TRIPS_SCHEMA = (
    "trip_id string, vehicle_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, duration_min bigint, "
    "n_pings bigint, origin_sensor string, origin_lat double, origin_lon double, dest_sensor string, "
    "dest_lat double, dest_lon double"
)


def filter_period(pings: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, date_col: str | None = None) -> DataFrame:
    """Keep pings with ``start <= ts < end`` (wall clock, no zone); NULL times drop out.

    When the table is partitioned by a date column, pass it as ``date_col`` so that the same
    period also prunes partitions.
    """
    cond = (F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(end))
    if date_col and date_col in pings.columns:
        start_date = start[:10]
        end_date = end[:10]
        end_cond = F.col(date_col) < F.lit(end_date).cast("date") if end[11:] in ("", "00:00:00") else F.col(date_col) <= F.lit(end_date).cast("date")
        cond = cond & (F.col(date_col) >= F.lit(start_date).cast("date")) & end_cond
    return pings.where(cond)


def trip_pings(pings: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Pings that take part in segmentation: the period's pings with a vehicle (NULL plates drop out).

    The plate compares as exact text; the empty string is a vehicle like any other.
    """
    return filter_period(pings, start, end).where(F.col("vehicle_id").isNotNull())


def _with_minute(pings: DataFrame) -> DataFrame:
    return pings.withColumn("_m", minute_index(F.col("ts")))


def minute_rows(pings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (vehicle, minute): ping count and the first and last ping in ping order.

    ``by`` names columns that split a vehicle's pings further, such as the week.
    """
    order = F.struct(*[F.col(c) for c in PING_ORDER])
    return (
        _with_minute(pings)
        .groupBy("vehicle_id", *by, "_m")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(order).alias("_first"),
            F.max(order).alias("_last"),
        )
    )


def merged_minutes(minutes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add up minute rows that were made from separate sets of pings, to one row per (vehicle, minute)."""
    return minutes.groupBy("vehicle_id", *by, "_m").agg(
        F.sum("_n").cast("long").alias("_n"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )


def minute_chain(minutes: DataFrame, gaps: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Add, per minute row, the previous minute of the vehicle and the trip number under each gap.

    ``_seq_<g>`` counts the vehicle's trip-starting minutes up to this one: a minute starts a trip
    when the vehicle has no earlier minute or the earlier one lies more than ``g`` minute
    boundaries back. With ``by``, a vehicle is chained anew for each value of those columns.
    """
    w = Window.partitionBy("vehicle_id", *by).orderBy("_m")
    chained = minutes.withColumn("_prev_m", F.lag("_m").over(w)).withColumn("_prev_ts", F.lag(F.col("_last.ts")).over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seqs = {}
    for g in gaps:
        starts = F.when(F.col("_prev_m").isNull() | ((F.col("_m") - F.col("_prev_m")) > F.lit(int(g))), 1).otherwise(0)
        seqs[f"_seq_{int(g)}"] = F.sum(starts).over(running).cast("long")
    return chained.withColumns(seqs)


def _trip_id(vehicle: Column, seq: Column) -> Column:
    return F.concat(vehicle, F.lit("_"), seq.cast("string"))


def trips_from_minutes(chain: DataFrame, seq_col: str, extra_keys: Sequence[str] = ()) -> DataFrame:
    keys = ["vehicle_id", *extra_keys, seq_col]
    agg = chain.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_pings"),
        F.min("_first").alias("_o"),
        F.max("_last").alias("_d"),
    )
    start_ts = F.col("_o.ts")
    end_ts = F.col("_d.ts")
    return agg.select(
        *[F.col(k) for k in extra_keys],
        _trip_id(F.col("vehicle_id"), F.col(seq_col)).alias("trip_id"),
        F.col("vehicle_id"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        (minute_index(end_ts) - minute_index(start_ts)).alias("duration_min"),
        F.col("n_pings"),
        F.col("_o.sensor_id").alias("origin_sensor"),
        F.col("_o.lat").alias("origin_lat"),
        F.col("_o.lon").alias("origin_lon"),
        F.col("_d.sensor_id").alias("dest_sensor"),
        F.col("_d.lat").alias("dest_lat"),
        F.col("_d.lon").alias("dest_lon"),
    )


def segment_trips(pings: DataFrame, gap_min: int = GAP_MIN) -> DataFrame:
    """Trips of already period-filtered pings with a vehicle (see :func:`trip_pings`)."""
    chain = minute_chain(minute_rows(pings), [gap_min])
    return trips_from_minutes(chain, f"_seq_{int(gap_min)}")


def build_trips(pings: DataFrame, gap_min: int = GAP_MIN, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Silver trips table: one row per trip of the period.

    ``duration_min`` counts minute boundaries between the first and last ping (0 for one ping);
    ``n_pings`` counts repeats too. Trips are cut at the period edges; midnight does not cut.
    ``trip_id`` is the vehicle, an underscore and the trip's number within the vehicle, from 1.
    """
    return segment_trips(trip_pings(pings, start, end), gap_min)


def all_trips(pings: DataFrame, gap_min: int = GAP_MIN) -> DataFrame:
    """The trips of all pings with a vehicle and a time, not cut at any period's edges."""
    return segment_trips(pings.where(F.col("ts").isNotNull() & F.col("vehicle_id").isNotNull()), gap_min)


def weekly_trips(pings: DataFrame, gap_min: int = GAP_MIN, first_day: str = PERIOD_START) -> DataFrame:
    """The trips of every week, each week cut as a period of its own, with ``week_start`` in front.

    Weeks are counted from ``first_day`` in both directions. A minute lies in one week, so all weeks
    come from one pass over the pings.
    """
    return trips_by_week(weekly_minutes(pings, first_day), gap_min)


def weekly_minutes(pings: DataFrame, first_day: str = PERIOD_START) -> DataFrame:
    """The minute rows of all pings with a vehicle and a time, with the week each lies in."""
    known = pings.where(F.col("ts").isNotNull() & F.col("vehicle_id").isNotNull())
    return minute_rows(known.withColumn("week_start", week_start(F.col("ts"), first_day)), ["week_start"])


def trips_by_week(minutes: DataFrame, gap_min: int = GAP_MIN) -> DataFrame:
    """The trips of :func:`weekly_trips`, from minute rows with one row per vehicle and minute."""
    by = ["week_start"]
    return trips_from_minutes(minute_chain(minutes, [gap_min], by), f"_seq_{int(gap_min)}", by)


def sweep_trips(
    pings: DataFrame,
    gaps: Sequence[int] = SWEEP_GAPS,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """The trips under each silence threshold, from one scan and one vehicle exchange.

    One running trip number per threshold is computed on the same window; the minute rows are
    then fanned out to ``(gap_min, trip number)`` and grouped, which stays inside the vehicle
    partitioning. Output has ``gap_min`` and the trip columns without end coordinates.
    """
    gaps = [int(g) for g in gaps]
    if not gaps:
        raise ValueError("at least one threshold is needed")
    chain = minute_chain(minute_rows(trip_pings(pings, start, end)), gaps)
    fanned = chain.select(
        "vehicle_id",
        "_n",
        "_first",
        "_last",
        F.inline(F.array(*[F.struct(F.lit(g).alias("gap_min"), F.col(f"_seq_{g}").alias("_seq")) for g in gaps])),
    )
    trips = trips_from_minutes(fanned, "_seq", extra_keys=("gap_min",))
    return trips.select(
        F.col("gap_min").cast("int").alias("gap_min"),
        "trip_id",
        "vehicle_id",
        "start_ts",
        "end_ts",
        "duration_min",
        "n_pings",
        "origin_sensor",
        "dest_sensor",
    )


def _ping_level(pings: DataFrame, gap_min: int) -> DataFrame:
    """Period pings joined with their minute's chain values (previous minute's last time, trip number)."""
    base = _with_minute(pings)
    chain = minute_chain(minute_rows(pings), [gap_min]).select(
        "vehicle_id", "_m", "_prev_ts", F.col(f"_seq_{int(gap_min)}").alias("trip_seq")
    )
    return base.join(chain, ["vehicle_id", "_m"], "inner")


def ping_gaps(pings: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, gap_min: int = GAP_MIN) -> DataFrame:
    """Per ping: the vehicle's previous ping time in ping order and the minute boundaries since.

    Within a minute the previous ping comes from a window over ``(vehicle, minute)``; the first
    ping of a minute takes the last ping time of the vehicle's previous minute.
    """
    joined = _ping_level(trip_pings(pings, start, end), gap_min)
    w = Window.partitionBy("vehicle_id", "_m").orderBy(*[F.col(c).asc_nulls_first() for c in PING_ORDER])
    prev_ts = F.coalesce(F.lag("ts").over(w), F.col("_prev_ts"))
    with_prev = joined.withColumn("prev_ts", prev_ts)
    gap = F.when(F.col("prev_ts").isNotNull(), F.col("_m") - minute_index(F.col("prev_ts")))
    return with_prev.select(
        "vehicle_id", "ts", "sensor_id", "lat", "lon", "prev_ts", gap.cast("long").alias("gap_min"), "trip_seq"
    )


def flag_trip_starts(pings: DataFrame, gap_min: int = GAP_MIN, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per ping: ``is_start`` is 1 for the vehicle's first ping or after a gap above the threshold."""
    gaps = ping_gaps(pings, start, end, gap_min)
    is_start = F.when(F.col("gap_min").isNull() | (F.col("gap_min") > F.lit(int(gap_min))), 1).otherwise(0)
    return gaps.select("vehicle_id", "ts", "sensor_id", "lat", "lon", "gap_min", is_start.cast("int").alias("is_start"))


def assign_trip_ids(pings: DataFrame, gap_min: int = GAP_MIN, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per ping: its trip number within the vehicle and trip id.

    The trip number counts the vehicle's trip-starting pings at or before this ping's time, so
    pings sharing a time share a trip. It equals the number of its minute, so no ping-level
    window is needed.
    """
    joined = _ping_level(trip_pings(pings, start, end), gap_min)
    return joined.select(
        "vehicle_id",
        "ts",
        "sensor_id",
        "lat",
        "lon",
        F.col("trip_seq").cast("long").alias("trip_seq"),
        _trip_id(F.col("vehicle_id"), F.col("trip_seq")).alias("trip_id"),
    )


def trip_passages(pings: DataFrame, gap_min: int = GAP_MIN) -> DataFrame:
    """Which sensor each trip passed and when: ``(vehicle_id, trip_seq, ts, sensor_id)`` per ping of :func:`all_trips`."""
    known = pings.where(F.col("ts").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("sensor_id").isNotNull())
    return _ping_level(known, gap_min).select("vehicle_id", "trip_seq", "ts", "sensor_id")


def moving_trips(trips: DataFrame) -> DataFrame:
    """Trips that end at a different sensor from where they started (round and one-ping trips drop out)."""
    return trips.where(F.col("origin_sensor") != F.col("dest_sensor"))


def trip_lengths(trips: DataFrame) -> DataFrame:
    """Each moving trip with the great-circle distance between its end pings and a mean speed.

    ``length_km`` is the haversine distance from the origin ping's position to the destination
    ping's; ``speed_kmh`` divides it by the duration and is NULL for trips of zero minutes. A
    straight-line length, so a lower bound on the distance driven. One row per trip, no shuffle.
    """
    length = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    return moving_trips(trips).select(
        "trip_id",
        "vehicle_id",
        "start_ts",
        "duration_min",
        "origin_sensor",
        "dest_sensor",
        length.alias("length_km"),
        F.when(F.col("duration_min") > 0, length * 60.0 / F.col("duration_min")).alias("speed_kmh"),
    )


def first_trips(trips: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` earliest trips, ties broken by trip id: a top-k, not a full sort."""
    return trips.orderBy(F.col("start_ts").asc(), F.col("trip_id").asc()).limit(n)


def trip_statistics(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline trip figures, over all trips or per group of ``by`` columns.

    Percentiles are exact with linear interpolation; durations are whole minutes within a
    bounded period, so the exact percentile's value map stays small at any data volume.
    """
    n = F.count(F.lit(1))
    same = F.count_if(F.col("origin_sensor") == F.col("dest_sensor"))
    aggs = [
        n.cast("long").alias("n_trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.percentile(F.col("duration_min"), F.lit(0.5)).alias("median_duration_min"),
        F.percentile(F.col("duration_min"), F.lit(0.95)).alias("p95_duration_min"),
        same.cast("long").alias("n_same_sensor"),
        F.try_divide(same * 100.0, n).alias("pct_same_sensor"),
        F.count_distinct(F.col("origin_sensor"), F.col("dest_sensor")).cast("long").alias("n_od_pairs"),
        F.avg("n_pings").alias("avg_pings"),
    ]
    grouped = trips.groupBy(*by) if by else trips
    return grouped.agg(*aggs)


def corridor_label(origin: Column, dest: Column) -> Column:
    return F.concat(origin, F.lit("->"), dest)


def top_sensor_corridors(trips: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` busiest directed sensor pairs, same-sensor pairs included.

    Ranked by trip count descending, then origin and destination ascending. Without ``by`` this
    is a global top-k; with ``by`` it ranks within each group, and Spark limits each group
    before the window.
    """
    return rank_corridors(trips.groupBy(*by, "origin_sensor", "dest_sensor").agg(F.count(F.lit(1)).cast("long").alias("n_trips")), k, by)


def rank_corridors(counts: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` busiest of already counted sensor pairs, ranked as :func:`top_sensor_corridors` does."""
    order = [F.col("n_trips").desc(), F.col("origin_sensor").asc(), F.col("dest_sensor").asc()]
    if by:
        ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    else:
        # The limit bounds the window below to k rows.
        ranked = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        *[F.col(c) for c in by],
        F.col("rank").cast("int").alias("rank"),
        corridor_label(F.col("origin_sensor"), F.col("dest_sensor")).alias("corridor"),
        "origin_sensor",
        "dest_sensor",
        "n_trips",
    )
