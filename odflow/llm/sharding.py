"""Sharding by fixed virtual slots.

Records hash into thousands of slots, and a small versioned map says which shard holds each slot. To
rebalance, or to add a shard, the map is edited and only the slots it moves are copied; no record
changes its slot. Shards are balanced by bytes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.session import RoundTables, fresh_dir
from odflow.sources.tables import read_table

SLOTS = 4096
SHARDS = 8
# Rows of a slot of even size are numbered in this many runs side by side, those of larger slots in more.
RUNS = 16


def edit_slot_map(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of each slot after balancing bytes, starting from the ``current`` map.

    A shard above its even share gives away slots, largest first, as long as it stays at or above that
    share. These and slots without a shard then go, largest first, to whichever shard is
    lightest. Without a current map all slots are dealt that way.
    """
    share = sum(slot_bytes.values()) / shards
    kept = {s: n for s, n in (current or {}).items() if n < shards and s in slot_bytes}
    loads = [0] * shards
    for slot, shard in kept.items():
        loads[shard] += slot_bytes[slot]
    for slot in sorted(kept, key=lambda s: (-slot_bytes[s], s)):
        if slot_bytes[slot] and loads[kept[slot]] - slot_bytes[slot] >= share:
            loads[kept.pop(slot)] -= slot_bytes[slot]
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for slot in sorted(slot_bytes.keys() - kept.keys(), key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(lightest)
        kept[slot] = shard
        heapq.heappush(lightest, (load + slot_bytes[slot], shard))
    return kept


class SlotMap:
    """Versions of the slot-to-shard map in a folder, one Parquet table each; none is ever changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, version: int) -> dict[int, int]:
        rows = self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        return {r.slot: r.shard for r in rows}

    def write(self, version: int, shards: dict[int, int]) -> DataFrame:
        """Store a new version, at most one row per slot; fails if the version exists."""
        path = f"{self.folder}/version={version}"
        self.spark.createDataFrame(sorted(shards.items()), "slot int, shard int").coalesce(1).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def place_in_slots(documents: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, slot)`` for every row of ``documents (doc_id, text)``.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty. Equal texts share a
    slot, unless they make up more than an even shard: those are spread by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = RoundTables(documents.sparkSession, "slots").keep(
        documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Fewer than ``shards`` texts can be that large.
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * shards > total).select("key", F.lit(True).alias("large"))
    key = F.when(F.col("large"), F.xxhash64("key", "doc_id")).otherwise(F.col("key"))
    return rows.join(F.broadcast(large), "key", "left").select("doc_id", "size", "text_crc32", F.pmod(key, F.lit(slots)).cast("int").alias("slot"))


def shard_documents(documents: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS, version: int = 1) -> DataFrame:
    """Every row of ``documents`` with its virtual slot, its shard and its place in the shard.

    The map is stored in ``folder`` as ``version``, edited from the version before if there is one.
    Returns ``(doc_id, size, text_crc32, slot, shard, place)``; places count from 0 without gaps in
    each shard. Repeated rows each get a place, and other columns are ignored.
    """
    spark = documents.sparkSession
    placed = RoundTables(spark, "placed").keep(place_in_slots(documents, shards, slots))
    filled = placed.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    slot_bytes = {r.slot: r.bytes for r in filled}
    n_rows = sum(r.n for r in filled)
    runs = spark.createDataFrame([(r.slot, -(-r.n * slots * RUNS // n_rows)) for r in filled], "slot int, runs long")
    maps = SlotMap(spark, folder)
    current = maps.read(version - 1) if version > 1 else None
    slot_map = maps.write(version, edit_slot_map(slot_bytes, shards, current))
    rows = placed.join(F.broadcast(slot_map.join(runs, "slot")), "slot").withColumn("run", F.pmod(F.xxhash64("doc_id"), "runs"))
    # At most slots * (RUNS + 1) rows, however many documents there are.
    before = Window.partitionBy("shard").orderBy("slot", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "slot", "run").agg(F.count(F.lit(1)).alias("n"))
        .select("slot", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    order = Window.partitionBy("slot", "run").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("nth", F.row_number().over(order)).join(F.broadcast(starts), ["slot", "run"]).select(
        "doc_id", "size", "text_crc32", "slot", "shard", (F.col("start") + F.col("nth") - 1).alias("place")
    )


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes; ``slot`` is a row's place in its shard."""
    sharded = shard_documents(read_table(spark, folder, "documents"), fresh_dir(spark, "slot-map"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
