"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each of 64 positions, set where more than half of the text's
shingle hashes have it set. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group named by its smallest id.

Two fingerprints that differ in at most ``radius`` bits agree in full on at least ``k`` of
``radius + k`` blocks of bits. Each fingerprint therefore goes to one shard for every choice of
``k`` blocks and their value, and only meets fingerprints of the same shard. A shard builds a
BK-tree, whose children are keyed by their Hamming distance to the parent, and a search follows
only children within the radius. Trees travel with the shuffle rather than by broadcast, as all of
them together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import shared_side, text_pieces
from odflow.operators.components import edge_components
from odflow.session import RoundTables
from odflow.sources.tables import read_table

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4

# Most fingerprints of one shard in a tree; larger shards are searched in pairs of parts.
PART_SIZE = 4096
# Shards hold about this many fingerprints at most if bits are evenly spread.
SHARD_SIZE = 128


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, 0 for a text without words.

    ASCII letters count as lower case. Words are runs without ASCII white space; a shingle is
    ``shingle_words`` words joined by blanks, or all words of a shorter text.
    """
    ones, n, held = np.zeros(BITS, np.int64), 0, []
    for piece in text_pieces(text):
        words = held + piece.encode("utf-8", "surrogatepass").lower().split()
        if len(words) < shingle_words:
            held = words
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        joined = b" ".join(words)
        spans = zip(starts.tolist(), ends[shingle_words - 1 :].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += _bit_counts(hashes)
        n += len(hashes)
        held = words[len(words) - shingle_words + 1 :]
    if n == 0:
        if not held:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(held), SEED)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


class BKTree:
    """A fingerprint with its row, and subtrees of further ones keyed by their Hamming distance to it."""

    __slots__ = ("value", "row", "size", "children")

    def __init__(self, value: int, row: int):
        self.value, self.row, self.size = value, row, 1
        self.children: dict[int, BKTree] = {}

    def add(self, value: int, row: int) -> None:
        node = self
        while True:
            node.size += 1
            away = (node.value ^ value).bit_count()
            if away not in node.children:
                node.children[away] = BKTree(value, row)
                return
            node = node.children[away]

    def take(self, query: int, radius: int) -> list[int]:
        """Remove and return the rows within ``radius`` bits of ``query``; emptied subtrees go."""
        away = (self.value ^ query).bit_count()
        found = []
        if away <= radius and self.row >= 0:
            found.append(self.row)
            self.row = -1
        for k in [k for k in self.children if -radius <= k - away <= radius]:
            child = self.children[k]
            found += child.take(query, radius)
            if child.size == 0:
                del self.children[k]
        self.size -= len(found)
        return found


def shard_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all pairs within ``radius`` bits, fewer than there are ids.

    Each group is walked from its first member: a search takes the neighbours out of the tree, and
    they are searched next. An id is found once, so large groups cost no more links than members.
    """
    values = prints.tolist()
    tree = BKTree(values[0], 0)
    for row, value in enumerate(values[1:], 1):
        tree.add(value, row)
    left, right, done = [], [], [False] * len(values)
    for first in range(len(values)):
        queue = [] if done[first] else [first]
        while queue and tree.size:
            row = queue.pop()
            for found in tree.take(values[row], radius):
                done[found] = True
                if found != row:
                    left.append(row)
                    right.append(found)
                    queue.append(found)
    return ids[np.array(left, np.int64)], ids[np.array(right, np.int64)]


def similar_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(src, dst)`` between ids of distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has ``print`` (long, each once) and ``id`` (long). Chains of the returned links join
    exactly the ids that chains of all such pairs join.
    """
    n = prints.count()
    k = 1
    while n >> (BITS * k // (radius + k)) > SHARD_SIZE:
        k += 1
    edges = [BITS * i // (radius + k) for i in range(radius + k + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, k)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select(
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("table", "value"), "print", "id"
    )
    parts = (
        keyed.groupBy("table", "value")
        .agg(F.ceil(F.count(F.lit(1)) / PART_SIZE).cast("int").alias("parts"))
        .where(F.col("parts") > 1)
    )
    # A shard in p parts is searched as all p * (p + 1) / 2 pairs of parts, one pair at a time.
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cut = (
        keyed.join(parts, ["table", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("table", "value", "print", "id", part.alias("part"), other.alias("other"))
        .select("table", "value", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "print", "id")
    )
    shard = ["table", "value", "a", "b"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            keys = frame[shard].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(frame) else np.array([0])
            held = frame.iloc[starts[-1] :]
            yield _searched(frame.iloc[: starts[-1]], np.append(starts[:-1], starts[-1]), radius)
        if held is not None:
            yield _searched(held, np.array([0, len(held)]), radius)

    # Sorting brings the shards of a partition one after the other; a task holds one at a time.
    return cut.repartition(*shard).sortWithinPartitions(*shard).mapInPandas(search, "src long, dst long").distinct()


def _searched(frame: pd.DataFrame, bounds: np.ndarray, radius: int) -> pd.DataFrame:
    prints, ids = frame["print"].to_numpy(np.int64).view(np.uint64), frame["id"].to_numpy(np.int64)
    found = [shard_links(prints[a:b], ids[a:b], radius) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
    if not found:
        return pd.DataFrame({"src": np.array([], np.int64), "dst": np.array([], np.int64)})
    return pd.DataFrame({"src": np.concatenate([x for x, _ in found]), "dst": np.concatenate([y for _, y in found])})


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents (doc_id, text)``.

    The fingerprint is 16 lower-case hex digits; the component is the smallest doc_id reachable
    over links of at most ``max_bits`` differing bits, the document's own included. Null, empty
    and blank texts have fingerprint zero and are linked like any other; repeated rows stay
    repeated. A row without doc_id gets the component of its fingerprint, null if no row of
    the component has an id. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    tables = RoundTables(documents.sparkSession, "simhash")
    marked = tables.keep(documents.select(F.col("doc_id").cast("long"), simhash("text").alias("print")))
    prints = tables.keep(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    # Fingerprints are linked, not documents, so that a link through rows without doc_id counts too.
    links = similar_links(prints.select("print", F.col("print").alias("id")), max_bits).select("src", "dst")
    labels = edge_components(links).withColumnRenamed("id", "print")
    grouped = tables.keep(prints.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")))
    smallest = tables.keep(grouped.groupBy("label").agg(F.min("first").alias("component_id")))
    named = grouped.join(shared_side(smallest, 16), "label").select("print", "component_id")
    # The only step after this join's own shuffle, so that Spark can split the rows of a common fingerprint.
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents``, with their own columns, that have the smallest doc_id of their group.

    Rows without doc_id have no place in a group and stay, as do repeated rows of one doc_id.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    dropped = RoundTables(documents.sparkSession, "copies").keep(groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct())
    return documents.join(shared_side(dropped, 16), documents["doc_id"] == dropped["copy_id"], "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
