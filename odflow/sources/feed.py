"""The delivered feed: semicolon-separated ISO-8859-1 text with a header line.

Delivered files land as a table of lines, ``(file_name, line_no, line)`` with the raw bytes of
each line, so that every row keeps its file and line number. :func:`parse_feed_lines` decodes
and splits those lines with Spark expressions, in parallel over any number of lines and files,
and sets malformed lines aside with their file, line number and reason instead of stopping.

Splitting follows the usual quoting rules: a field may be enclosed in double quotes, inside
which ``;`` is data and a doubled quote stands for one quote. A quote inside a field that does not
start with one is ordinary text. An empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.session import RoundTables
from odflow.settings import FEED_COLUMNS

NUMERIC_FIELDS = ("speed", "speed_limit")

# Numbers as text: decimal or scientific notation, or the special values Spark writes.
_NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

# The parser stops a job at a line with more columns than this.
_MAX_SEPARATORS = 20_000

# A field in quotes with what precedes it. Possessive repeats keep no state, however long the field is.
_QUOTED = r'(^|;)"[^"]*+(?:""[^"]*+)*+"(?=;|\z)'

_BAD_LINE = "_bad_line"
_CSV = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD_LINE, "maxCharsPerColumn": "-1"}


def _badly_quoted(text: Column, fields: Sequence[Column]) -> Column:
    """Whether a field opens a quote that it does not close, or closes one too early.

    The parser returns such a field with the opening quote kept, or runs to the end of the line.
    """
    as_quoted = lambda field: F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    early = [field.startswith('"') & ~F.contains(text, as_quoted(field)) for field in fields]
    last = fields[-1]
    open_end = ~F.endswith(text, F.concat(F.lit(";"), last)) & ~F.endswith(text, F.concat(F.lit(";"), as_quoted(last)))
    bad = F.lit(False)
    for found in [*early, open_end]:
        bad = bad | F.coalesce(found, F.lit(False))
    return bad


def parse_feed_lines(
    lines: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    numeric: Sequence[str] = NUMERIC_FIELDS,
    encoding: str = "ISO-8859-1",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse landed feed lines; return ``(rows, quarantine, skipped)``.

    ``rows`` has the declared raw schema, one row per data line with exactly the expected
    number of fields, repeats kept, text fields exactly as decoded. ``quarantine`` has
    ``file_name``, ``line_no``, ``line`` (decoded) and ``reason`` for lines with a wrong field
    count, bad quoting or a numeric field that does not parse. ``skipped`` holds the header
    lines (the first line of each file and any repeat of it) and empty lines. Every input line
    is in exactly one of the three.
    """
    header = ";".join(columns)
    text = F.decode(F.col("line"), encoding)
    decoded = lines.select("file_name", "line_no", text.alias("text"))
    is_skipped = (F.col("line_no") == 0) | (F.col("text") == F.lit(header)) | (F.col("text") == F.lit(""))
    skipped = decoded.where(is_skipped)
    schema = ", ".join(f"{c} string" for c in [*columns, _BAD_LINE])
    separators = lambda text: F.length(text) - F.length(F.replace(text, F.lit(";"), F.lit("")))
    # Few lines have so many separators that the quoted ones must be left out of the count.
    parses = (separators(F.col("text")) <= _MAX_SEPARATORS) | (separators(F.regexp_replace("text", _QUOTED, "$1")) <= _MAX_SEPARATORS)
    data = decoded.where(~is_skipped).withColumn("_f", F.when(parses, F.from_csv("text", F.lit(schema), _CSV)))
    # An empty field is NULL, quoted or not.
    fields = {c: F.nullif(F.col("_f")[c], F.lit("")) for c in columns}
    numbers_ok = F.lit(True)
    for c in numeric:
        numbers_ok = numbers_ok & (fields[c].isNull() | fields[c].rlike(_NUMBER))
    reason = (
        F.when(F.col("_f").isNull() | F.col("_f")[_BAD_LINE].isNotNull(), F.lit(f"not {len(columns)} fields"))
        .when(_badly_quoted(F.col("text"), list(fields.values())), F.lit("malformed quoting"))
        .when(~numbers_ok, F.lit("numeric field does not parse"))
    )
    checked = data.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select(
        *[(fields[c].cast("double") if c in numeric else fields[c]).alias(c) for c in columns]
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", F.col("text").alias("line"), "reason")
    return rows, quarantine, skipped.select("file_name", "line_no")



def read_delimited_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as the table of lines that :func:`parse_feed_lines` takes.

    Large files are read in splits by many tasks. Lines end with a line feed, with or without a carriage
    return before it; after a line feed at the end of a file comes one more, empty line. An empty file has none.

    Lines are written once to the shared folder, because a second read of the files could split them
    differently: a line's number is its place in its split plus the lines of the splits before.
    """
    value = F.col("value").cast("binary")
    ends_in_return = F.substring(value, -1, 1) == F.lit(b"\r")
    line = F.when(ends_in_return, F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    # Names come as in a URL, but with plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = RoundTables(spark, "feed").keep(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("path"), name.alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"), (F.length(value) + 1).alias("size"), line.alias("line"),
        )
    )
    file = ["path", "file_name", "file_size"]
    splits = lines.groupBy(*file, "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start")) - F.col("n")
    shift = splits.select("path", "start", (before - F.col("first")).alias("shift"))
    numbered = lines.join(F.broadcast(shift), ["path", "start"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
    # With a line feed for each line the sizes add up to the file's, but for a byte order mark, which the reader leaves out.
    closed = splits.groupBy(*file).agg(F.sum("n").alias("line_no"), F.sum("size").alias("size")).where(F.col("size").isin(F.col("file_size"), F.col("file_size") - 3))
    return numbered.unionByName(closed.select("file_name", "line_no", F.lit(b"").alias("line")))
