"""Best-fit packing of documents into training sequences, with conflicts.

Each document, cut at the sequence length if longer, goes to the sequence whose free space fits it
most tightly and that holds neither its source nor a copy or near copy of it yet. Pieces are dealt at random to
groups of bounded size, and each group is packed by one task; with thousands of pieces a group
already fills its sequences almost as well as one packing of the whole corpus would.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import shared_side, split_words
from odflow.llm.simhash import near_duplicates
from odflow.session import RoundTables
from odflow.sources.tables import read_table

CAPACITY = 2048
GROUP_PIECES = 8192


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each piece; largest pieces are placed first.

    Open bins are listed by free space. Each carries the set of its sources and of its duplicate clusters as
    bits. The search starts at the piece's own size and goes on to the next larger free space until a
    bin has neither; without one, a new bin is opened. Null sources and clusters conflict with nothing.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    copies = Counter(c for c in clusters if c is not None)
    cluster_bits = {c: 1 << i for i, c in enumerate(c for c, n in copies.items() if n > 1)}
    # Free space to its bins, oldest first; the bits of ``filled`` say which lists have any.
    by_space: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
    filled, bins, placed = 0, 0, [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[i], source_bits.get(sources[i], 0), cluster_bits.get(clusters[i], 0)
        chosen = None
        larger = filled >> size << size
        while larger and chosen is None:
            space = (larger & -larger).bit_length() - 1
            chosen = next((b for b, (s, c) in by_space[space].items() if not (s & source or c & cluster)), None)
            larger &= larger - 1
        if chosen is None:
            chosen, space, held = bins, capacity, (0, 0)
            bins += 1
        else:
            held = by_space[space].pop(chosen)
            if not by_space[space]:
                filled &= ~(1 << space)
        placed[i] = (chosen, capacity - space)
        if space > size:
            by_space[space - size][chosen] = (held[0] | source, held[1] | cluster)
            filled |= 1 << (space - size)
    return placed


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``pack_id`` and ``offset``, the sequence and the place in it of each piece.

    ``pieces`` has ``doc_id``, ``start``, ``size`` (1 to ``capacity``), ``source``, ``cluster`` and
    ``digest``, a hash of the text that spreads the pieces of documents without an id.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        text = lambda c: frame[c].astype(object).where(frame[c].notna(), None).tolist()
        placed = best_fit(frame["size"].tolist(), text("source"), text("cluster"), capacity)
        first = int(frame["group"].iloc[0]) << 32
        frame["pack_id"] = [first + b for b, _ in placed]
        frame["offset"] = [o for _, o in placed]
        return frame[["doc_id", "start", "size", "pack_id", "offset"]]

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "digest"), F.lit(groups)))
    return grouped.groupBy("group").applyInPandas(pack, "doc_id long, start long, size long, pack_id long, offset long")


def pack_documents(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``documents (doc_id, text, source)`` packed into sequences of ``capacity`` words.

    A document takes its words and one end mark, so an empty or null text takes one place; it is cut
    into pieces of at most ``capacity``. Returns ``(doc_id, start, size, pack_id, offset)``: the
    piece's first word in the document, its length, its sequence and its place there. No sequence
    holds two pieces of one source, or of texts that are equal or in one near-duplicate group; a null source
    conflicts with nothing. Repeated rows are packed as often as they come, and other columns are ignored.
    """
    tables = RoundTables(documents.sparkSession, "pieces")
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    # Groups are made of texts, not of ids, so that rows without an id have one too. A group is named by one of its texts.
    groups = near_duplicates(documents.select(digest.alias("doc_id"), "text"))
    copies = tables.keep(groups.where("doc_id != component_id").select(F.col("doc_id").alias("digest"), F.col("component_id").alias("cluster")).distinct())
    length = (F.size(split_words(F.col("text"))) + 1).cast("long")
    measured = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), digest.alias("digest"), length.alias("length"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(capacity).cast("long")))
    pieces = tables.keep(
        measured.join(shared_side(copies, 16), "digest", "left")
        .select("doc_id", "source", F.coalesce("cluster", "digest").alias("cluster"), "digest", "length", start.alias("start"))
        .select("doc_id", "source", "cluster", "digest", "start", F.least(F.lit(capacity), F.col("length") - F.col("start")).alias("size"))
    )
    return pack_pieces(pieces, capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 words."""
    return pack_documents(read_table(spark, folder, "documents"))
