"""URL filters: allow and block rules for hosts with their subdomains and path prefixes.

A URL is expanded into every expression that a rule for it could have: each ending of its host, as
many labels as some rule has, with each beginning of its path, as long as some rule's. Expressions
meet the rules by the first bytes of their SHA-256, as a list of millions of rules is shared by short
hashes; the full digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import shared_side
from odflow.session import RoundTables
from odflow.sources.tables import read_table

# Verdict, host and path beginning.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Verdict for a URL that no rule fits.
DEFAULT_VERDICT = "allow"

PREFIX_DIGITS = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The host runs from the first ``://`` to the next
    ``/``, ``?`` or ``#``, with A-Z in lower case; the path runs on to ``?`` or ``#``. Both are empty for a
    null URL or one without ``://``. Of the rules that fit, the longest decides, and of equal ones
    a block. Each distinct URL is looked up once; repeated rows stay repeated, and other columns
    are ignored.
    """
    tables = RoundTables(pages.sparkSession, "urls")
    expression = F.concat("host", "path")
    listed = tables.keep(
        rules.select(F.col("verdict").alias("ruling"), expression.alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    # The few label counts and path lengths that occur among the rules.
    labels, sizes = listed.agg(F.collect_set("labels"), F.collect_set("size")).first()
    rest = F.substr("url", F.instr("url", "://") + F.lit(3))
    has_host = F.coalesce(F.instr("url", "://") > 0, F.lit(False))
    parts = pages.select(
        "page_id",
        F.when(has_host, F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)).otherwise("").alias("host"),
        F.when(has_host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("").alias("path"),
    )
    host = F.split("host", r"\.")
    endings = [F.array_join(F.slice(host, F.greatest(F.size(host) - (k - 1), F.lit(1)), k), ".") for k in labels]
    beginnings = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes]
    expanded = (
        parts.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_distinct(F.array(*[F.concat(h, p) for h in endings for p in beginnings]))).alias("expression"))
        .where("expression is not null")
        .withColumn("full", F.sha2("expression", 256))
    )
    ranked = F.struct(F.length("rule").alias("size"), (F.col("ruling") == "block").alias("blocks"), "rule", F.col("ruling").alias("verdict"))
    decided = (
        expanded.join(shared_side(listed, 256), F.substring("full", 1, PREFIX_DIGITS) == F.col("prefix"))
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(ranked).alias("best"))
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL under the standard rules."""
    return url_verdicts(read_table(spark, folder, "pages"), spark.createDataFrame(list(RULES), "verdict string, host string, path string"))
