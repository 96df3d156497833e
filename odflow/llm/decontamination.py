"""Benchmark decontamination: find test items that documents contain, however long these are.

MinHash signatures of whole documents cannot find a short item in a long text, because their
similarity as sets is close to zero. Containment is therefore searched from the item's side. An
item keeps the smallest of its shingle hashes, as many as its size requires: a document that
holds a share ``t`` of the item's ``n`` shingles misses at most ``n - ceil(t * n)`` of them, so it
holds at least one of any ``n - ceil(t * n) + 1``. Every document shingle is looked up among these few
hashes, no containing document is missed, and the pairs found are checked on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import let, shared_side
from odflow.session import RoundTables
from odflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and spacing do not matter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, make) -> Column:
    """``make`` applied to each run of ``SHINGLE_WORDS`` words."""
    first = lambda w: F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0)))
    return let(words, lambda w: F.transform(first(w), lambda x, i: make(x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)])))


def contained_items(documents: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of document and test item whose distinct shingles lie in the document to the given share.

    Reads ``documents (doc_id, text)`` and ``benchmark (item_id, text)``; returns ``(doc_id, item_id,
    n_shingles, n_shared, containment)``, each pair once. Rows that share an id, or all lack one, count
    as one document or item, by the best of their rows. Items and texts under five words have
    no shingle and match nothing, as do null texts. Other columns are ignored.
    """
    tables = RoundTables(documents.sparkSession, "contained")
    shingle = _shingles(_words(F.col("text")), lambda *w: F.concat_ws(" ", *w))
    items = tables.keep(benchmark.select("item_id", F.array_distinct(shingle).alias("shingles")).where(F.size("shingles") > 0).distinct())
    n = F.size("shingles")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    sketch = tables.keep(items.select("item_id", F.explode(F.slice(hashes, 1, n - F.ceil(n * min_containment - 1e-9).cast("int") + 1)).alias("hash")))
    probes = documents.select("doc_id", F.explode(_shingles(_words(F.col("text")), lambda *w: F.xxhash64(F.concat_ws(" ", *w)))).alias("hash"))
    found = tables.keep(probes.join(shared_side(sketch, 24), "hash").select("doc_id", "item_id").distinct())
    # A document gets all items to check at once, at most the benchmark, so that its own shingles are made once.
    wanted = tables.keep(
        found.join(shared_side(items.withColumnRenamed("item_id", "wanted_id"), 4096), F.col("item_id").eqNullSafe(F.col("wanted_id")))
        .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list(F.struct("item_id", "shingles")).alias("wanted"))
    )
    # Ids are few bytes, so texts without any item are left out before the join that may shuffle texts.
    holders = tables.keep(found.select(F.col("doc_id").alias("holder")).distinct())
    # Only the document's shingles that some item has are kept; each item is then compared with these few.
    held = F.array_intersect(F.flatten("wanted.shingles"), shingle)
    shared = let(held, lambda h: F.transform("wanted", lambda i: F.struct(i.item_id.alias("item_id"), F.size(i.shingles).alias("n_shingles"), F.size(F.array_intersect(i.shingles, h)).alias("n_shared"))))
    return (
        documents.select("doc_id", "text")
        .join(shared_side(holders, 16), F.col("doc_id").eqNullSafe(F.col("holder")))
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("found_in")))
        .select("doc_id", F.inline(shared))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= min_containment - 1e-9)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("containment", "n_shingles", "n_shared")).alias("best"))
        .select("doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment")
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with their own columns, that contain no test item.

    Rows that share a doc_id, or all lack one, stay together or go together.
    """
    found = RoundTables(documents.sparkSession, "contaminated").keep(contained_items(documents, benchmark).select(F.col("doc_id").alias("found_in")).distinct())
    return documents.join(shared_side(found, 16), documents["doc_id"].eqNullSafe(found["found_in"]), "left_anti")


def contained_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
