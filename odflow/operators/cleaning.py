"""Bronze layer: typing raw readings, with unparseable rows set aside instead of failing the job.

Raw readings carry the reading time as day-first text and coordinates as text with a decimal
point or a decimal comma. Typing keeps every other column exactly as it landed (NULL, NaN,
case and spaces included) and renames the columns to the bronze names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.parsing import parse_coordinate, parse_day_first_time

BRONZE_COLUMNS = ("sensor_id", "address", "direction", "ts", "lat", "lon", "vehicle_id", "speed", "speed_limit")

BRONZE_SCHEMA = (
    "sensor_id string, address string, direction string, ts timestamp_ntz, lat double, lon double, "
    "vehicle_id string, speed double, speed_limit double"
)

# Bronze and its quarantine as they are written together, without the columns they are partitioned by.
LAYER_SCHEMA = f"{BRONZE_SCHEMA}, traffic_time string, latitude string, longitude string, reason string"

# Validation rules, in report order, and the raw column each one checks.
RULES = ("traffic_time", "latitude", "longitude", "plate")


def normalize_coordinates(readings: DataFrame) -> DataFrame:
    """The raw coordinate texts beside their values in degrees (NULL when not a number)."""
    return readings.select(
        "latitude",
        "longitude",
        parse_coordinate(F.col("latitude")).alias("lat"),
        parse_coordinate(F.col("longitude")).alias("lon"),
    )


def parse_event_time(readings: DataFrame) -> DataFrame:
    """The raw time text beside its wall-clock value (NULL when not a real day-first time)."""
    return readings.select("traffic_time", parse_day_first_time(F.col("traffic_time")).alias("ts"))


def _typed(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return readings.select(
        F.col("sensor_serial").alias("sensor_id"),
        "address",
        "direction",
        parse_day_first_time(F.col("traffic_time")).alias("ts"),
        parse_coordinate(F.col("latitude")).alias("lat"),
        parse_coordinate(F.col("longitude")).alias("lon"),
        F.col("plate").alias("vehicle_id"),
        F.col("speed").cast("double").alias("speed"),
        F.col("speed_limit").cast("double").alias("speed_limit"),
        "traffic_time",
        "latitude",
        "longitude",
        *carry,
    )


def _reason(ts: Column, lat: Column, lon: Column) -> Column:
    return F.concat_ws(
        "; ",
        F.when(ts.isNull(), F.lit("traffic_time is not a day-first date-time")),
        F.when(lat.isNull(), F.lit("latitude is not a number")),
        F.when(lon.isNull(), F.lit("longitude is not a number")),
    )


def typed_layer(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every raw reading once, typed, with the columns ``quarantined`` and ``reading_date`` to partition by.

    Written as one table, it holds bronze and the quarantine after a single pass over the readings:
    :func:`bronze_rows` and :func:`quarantined_rows` each read their own partitions. Raw texts and
    the reason are kept for quarantined rows only, which have no reading date.
    """
    ts, lat, lon, bad = (F.col(c) for c in ("ts", "lat", "lon", "quarantined"))
    flagged = _typed(readings, carry).withColumn("quarantined", ts.isNull() | lat.isNull() | lon.isNull())
    return flagged.select(
        *BRONZE_COLUMNS,
        *[F.when(bad, F.col(c)).alias(c) for c in ("traffic_time", "latitude", "longitude")],
        F.when(bad, _reason(ts, lat, lon)).alias("reason"),
        *carry,
        "quarantined",
        F.when(~bad, F.to_date(ts)).alias("reading_date"),
    )


def bronze_rows(layer: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The bronze pings of a typed layer."""
    return layer.where(~F.col("quarantined")).select(*BRONZE_COLUMNS, *carry)


def quarantined_rows(layer: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The quarantined readings of a typed layer, with their raw values and the reason."""
    return layer.where("quarantined").select(
        F.col("sensor_id").alias("sensor_serial"),
        "address",
        "direction",
        "traffic_time",
        "latitude",
        "longitude",
        F.col("vehicle_id").alias("plate"),
        "speed",
        "speed_limit",
        "reason",
        *carry,
    )


def clean_readings(readings: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Type raw readings into bronze pings; return ``(bronze, quarantine)``.

    A row whose time or either coordinate does not parse goes to the quarantine, with its raw
    values and the reason; every other row is kept, repeats included. Output rows plus
    quarantined rows equal input rows. Columns named in ``carry`` (for example a load date) are
    passed through unchanged at the end of both outputs.
    """
    layer = typed_layer(readings, carry)
    return bronze_rows(layer, carry), quarantined_rows(layer, carry)


def validate_readings(readings: DataFrame) -> DataFrame:
    """Rows breaking each bronze rule, in one pass; all four rules always reported.

    'traffic_time', 'latitude' and 'longitude' fail when the text does not parse; 'plate'
    fails when the plate is NULL (an empty plate is a value). A row can fail several rules.
    """
    failures = {
        "traffic_time": parse_day_first_time(F.col("traffic_time")).isNull(),
        "latitude": parse_coordinate(F.col("latitude")).isNull(),
        "longitude": parse_coordinate(F.col("longitude")).isNull(),
        "plate": F.col("plate").isNull(),
    }
    wide = readings.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[F.count_if(cond).cast("long").alias(f"_f_{rule}") for rule, cond in failures.items()],
    )
    rows = wide.select(
        "n_rows",
        F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"_f_{rule}").alias("n_failed")) for rule in RULES])),
    )
    pct = F.coalesce(F.try_divide(F.col("n_failed") * 100.0, F.col("n_rows")), F.lit(0.0))
    return rows.select("rule", "n_failed", pct.alias("pct_failed"), "n_rows")


def sample_vehicles(df: DataFrame, fraction: float, key: str = "vehicle_id") -> DataFrame:
    """All rows of a repeatable random subset of vehicles, each chosen with probability ``fraction``.

    The choice is a fixed 64-bit hash of the key alone, so every run and every partitioning
    picks the same vehicles, and a chosen vehicle keeps its whole history. NULL keys are never
    chosen.
    """
    buckets = 1 << 30
    threshold = int(round(fraction * buckets))
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    return df.where(F.col(key).isNotNull() & (h < F.lit(threshold)))
