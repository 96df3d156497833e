"""Profiling of any table: shape, missing values, ranges, distinct counts and frequent values.

Each profiler makes one aggregation pass over the table and then turns the single wide result
row into one row per column with ``inline``; per-value profiles unpivot first and let Spark's
partial aggregation collapse repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from odflow.functions.parsing import parse_coordinate, parse_day_first_time, parse_iso_time


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _rows(wide: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return wide.select(*keep, F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, the table's row count and column count."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows(counted, structs, keep=["n_rows"]).select(
        "position", "column_name", "data_type", "n_rows", F.lit(len(fields)).cast("int").alias("n_columns")
    )


def null_counts(df: DataFrame, count_nan: bool = False) -> list[Column]:
    """Aggregates that count the missing values of each column, in column order."""
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if count_nan and c in float_cols:
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).cast("long")

    return [missing(c) for c in df.columns]


def null_profile_rows(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column from a single row with ``n_rows`` and ``nulls``, the counts in column order."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("nulls")[i].alias("n_null")) for i, c in enumerate(columns)]
    pct = F.coalesce(F.try_divide(F.col("n_null") * 100.0, F.col("n_rows")), F.lit(0.0))
    return _rows(counted, structs, keep=["n_rows"]).select("column_name", "n_null", pct.alias("pct_null"))


def null_profile(df: DataFrame, count_nan: bool = False) -> DataFrame:
    """Missing values per column, count and percentage of rows, in one pass.

    Only NULL counts as missing by default; empty text and NaN are values. With ``count_nan``
    NaN in floating columns counts as missing too.
    """
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*null_counts(df, count_nan)).alias("nulls"))
    return null_profile_rows(counted, df.columns)


def rank_null_columns(profile: DataFrame) -> DataFrame:
    """Columns with missing values only, worst first; one row per column, so the window is small."""
    w = Window.orderBy(F.col("n_null").desc(), F.col("column_name").asc())
    return profile.where(F.col("n_null") > 0).select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "n_null", "pct_null"
    )


def spatiotemporal_bounds(pings: DataFrame, ts: str = "ts", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Earliest and latest time and the coordinate ranges, compared as typed values."""
    return pings.agg(
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def entity_counts(pings: DataFrame, vehicle: str = "vehicle_id", sensor: str = "sensor_id") -> DataFrame:
    """Rows, exact distinct vehicles and exact distinct sensors (NULL is not a value)."""
    return pings.agg(
        F.count(F.lit(1)).cast("long").alias("n_pings"),
        F.count_distinct(vehicle).cast("long").alias("n_vehicles"),
        F.count_distinct(sensor).cast("long").alias("n_sensors"),
    )


# Parts of a column name that tell its role, in the tables' languages, and whole names that do.
ROLE_PARTS = {"time": ("time", "data"), "lat": ("lat",), "lon": ("lon", "lng"), "vehicle": ("placa",), "sensor": ("sensor", "nserie")}
ROLE_NAMES = {"vehicle": ("hash",)}


def column_roles(columns: Sequence[str], roles: Mapping[str, str] | None = None) -> dict[str, str | None]:
    """The column of each role: the one given in ``roles``, else the first whose name fits, else None."""

    def fits(column: str, role: str) -> bool:
        name = column.lower()
        return name in ROLE_NAMES.get(role, ()) or any(part in name for part in ROLE_PARTS[role])

    unknown = set((roles or {}).values()) - set(columns)
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return {role: next((c for c in columns if fits(c, role)), None) for role in ROLE_PARTS} | dict(roles or {})


def audit_by_column_role(df: DataFrame, name: str, roles: Mapping[str, str] | None = None) -> DataFrame:
    """One row of bounds and exact distinct counts of a table whose layout is only known by its column names.

    Text times and coordinates are read as the bronze rules read them; missing, NaN and unreadable
    values are ignored. Bounds are NULL unless the table has a time and both coordinates.
    """
    found = column_roles(df.columns, roles)
    types = dict(df.dtypes)

    def value(role: str, kind: str, parse) -> Column:
        if not all(found[r] for r in ("time", "lat", "lon")):
            return F.lit(None).cast(kind)
        column = F.col(found[role])
        return parse(column) if types[found[role]] == "string" else column.cast(kind)

    ts = value("time", "timestamp_ntz", parse_day_first_time)
    lat, lon = [F.nullif(value(r, "double", parse_coordinate), F.lit(float("nan"))) for r in ("lat", "lon")]
    distinct = lambda role: F.count_distinct(found[role]) if found[role] else F.lit(0)
    figures = df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        distinct("vehicle").cast("long").alias("n_vehicles"),
        distinct("sensor").cast("long").alias("n_sensors"),
        *[f(c).alias(f"{label}_{n}") for n, c in (("ts", ts), ("lat", lat), ("lon", lon)) for label, f in (("min", F.min), ("max", F.max))],
    )
    names = [F.lit(found[r]).cast("string").alias(f"{r}_column") for r in ROLE_PARTS]
    return figures.select(F.lit(name).alias("table_name"), "n_rows", *names, *figures.columns[1:])


def approx_entity_counts(pings: DataFrame, vehicle: str = "vehicle_id", sensor: str = "sensor_id", rsd: float = 0.01) -> DataFrame:
    """Rows exactly, distinct vehicles and sensors by HyperLogLog++ with relative error ``rsd``.

    The sketches are merged map-side, so the shuffle carries one sketch per task whatever the
    number of distinct values.
    """
    return pings.agg(
        F.count(F.lit(1)).cast("long").alias("n_pings"),
        F.approx_count_distinct(vehicle, rsd).cast("long").alias("n_vehicles"),
        F.approx_count_distinct(sensor, rsd).cast("long").alias("n_sensors"),
    )


def numeric_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: minimum, maximum, sum, non-null count and mean (0 without values)."""
    cols = list(cols) if cols else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_mn{i}"), F.max(x).alias(f"_mx{i}"), F.sum(x).alias(f"_s{i}"), F.count(x).cast("long").alias(f"_n{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_mn{i}").alias("min_value"),
            F.col(f"_mx{i}").alias("max_value"),
            F.col(f"_s{i}").alias("sum_value"),
            F.col(f"_n{i}").alias("n_values"),
        )
        for i, c in enumerate(cols)
    ]
    rows = _rows(wide, structs)
    mean = F.when(F.col("n_values") > 0, F.col("sum_value") / F.col("n_values")).otherwise(F.lit(0.0))
    return rows.select("column_name", "min_value", "max_value", "sum_value", "n_values", mean.alias("mean_value"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample standard deviation, min, exact quartiles, max.

    Count, moments and range come from one aggregation pass. Quartiles interpolate linearly at
    ``p * (n - 1)`` and come from :func:`exact_quantiles`, which stays distributed however many
    distinct values a column has (coordinates of mobile sensors can have very many).
    """
    from odflow.operators.distributions import exact_quantiles

    cols = list(cols) if cols else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("long").alias(f"_n{i}"),
            F.avg(x).alias(f"_a{i}"),
            F.stddev_samp(x).alias(f"_sd{i}"),
            F.min(x).alias(f"_mn{i}"),
            F.max(x).alias(f"_mx{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_a{i}").alias("mean"),
            F.when(F.col(f"_n{i}") >= 2, F.col(f"_sd{i}")).alias("stddev"),
            F.col(f"_mn{i}").alias("min_value"),
            F.col(f"_mx{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    quartiles = (
        exact_quantiles(df, cols, (0.25, 0.5, 0.75))
        .groupBy("column_name")
        .agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    )
    # Both sides have one row per column.
    return _rows(wide, structs).join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "min_value", "q25", "q50", "q75", "max_value"
    )


def _unpivot_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def categorical_cardinality(df: DataFrame, high: int = 50, cols: Sequence[str] | None = None) -> DataFrame:
    """Per text column: distinct non-null values, their share of all rows, and whether above ``high``."""
    cols = list(cols) if cols else string_columns(df)
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    distinct = (
        _unpivot_strings(df, cols)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    full = names.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")
    )
    return full.select(
        "column_name",
        "n_distinct",
        F.coalesce(F.try_divide(F.col("n_distinct") * 100.0, n_rows), F.lit(0.0)).alias("pct_distinct"),
        (F.col("n_distinct") > high).alias("high_cardinality"),
    )


def top_values(df: DataFrame, k: int = 10, cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of every text column, ties by value (binary order).

    Spark limits each column's group to ``k`` rows before the ranking window.
    """
    cols = list(cols) if cols else string_columns(df)
    counts = (
        _unpivot_strings(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "n")


DATETIME_NAME_HINTS = ("time", "data", "dt")


def detect_datetime_columns(df: DataFrame, hints: Sequence[str] = DATETIME_NAME_HINTS, max_missing: float = 0.5) -> DataFrame:
    """Text columns whose name suggests a time and whose values mostly parse as date-times.

    A value parses when, whole and untrimmed, it is a day-first ``d/M/yyyy H:m:s`` time or else
    an ISO ``yyyy-MM-dd HH:mm:ss`` time of a real date. A candidate is accepted when NULL and
    unparsed values together are under ``max_missing`` of all rows. The table is not changed.
    """
    cands = [c for c in string_columns(df) if any(h in c.lower() for h in hints)]
    schema = "column_name string, n_parsed bigint, n_unparsed bigint, min_ts timestamp_ntz, max_ts timestamp_ntz"
    if not cands:
        return df.sparkSession.createDataFrame([], schema)
    aggs = [F.count(F.lit(1)).cast("long").alias("_n")]
    for i, c in enumerate(cands):
        parsed = F.coalesce(parse_day_first_time(F.col(c)), parse_iso_time(F.col(c)))
        aggs += [
            F.count(parsed).cast("long").alias(f"_p{i}"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).cast("long").alias(f"_u{i}"),
            F.min(parsed).alias(f"_lo{i}"),
            F.max(parsed).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_p{i}").alias("n_parsed"),
            F.col(f"_u{i}").alias("n_unparsed"),
            F.col(f"_lo{i}").alias("min_ts"),
            F.col(f"_hi{i}").alias("max_ts"),
        )
        for i, c in enumerate(cands)
    ]
    rows = _rows(wide, structs, keep=["_n"])
    missing = F.col("_n") - F.col("n_parsed")
    return rows.where((F.col("_n") > 0) & (missing < F.col("_n") * max_missing)).select(
        "column_name", "n_parsed", "n_unparsed", "min_ts", "max_ts"
    )
