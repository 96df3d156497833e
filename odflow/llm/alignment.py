"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Offsets at which tokens of both end divide a text into groups, and each
token of one side is linked to each of the other side in its group. A pair of linked tokens gets a
compressed bitmap of the documents that hold it: of each 64 documents, only masks with a bit set are kept. Bitmaps are
merged by OR and popcounted for document counts. How often a document holds a pair beyond the first time
stands in further masks, one per binary digit. The pairs' scores go back to the documents along the same postings.

Neither tokenizer joins what stands before a blank that follows a visible character with that blank. So texts are cut
there, and each distinct piece of a batch is encoded and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from odflow.llm.common import shared_side
from odflow.session import RoundTables
from odflow.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Pieces of which each distinct one is aligned once, pieces whose links are laid out together, and the documents and
# masks after which a worker starts a new block.
BATCH_PIECES = 3 << 17
SPREAD_PIECES = 1 << 17
BLOCK_DOCUMENTS = 1 << 16
BLOCK_MASKS = 1 << 22

_CUT = re.compile(r"(?<=\S) ")
_ROW = (
    "block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a_id int, b_id int, n_docs long, n_pair_links long, at array<int>, masks array<long>"
)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _byte_level_sizes(tokenizer: Tokenizer) -> list[int]:
    """Bytes of each entry: a byte-level vocabulary writes each byte as one character."""
    return [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]


class PieceAligner:
    """Aligns pieces of text, each given without the blank before it."""

    def __init__(self, definition: str, model: bytes):
        settings = json.loads(definition)
        if settings["model"]["type"] != "BPE" or settings.get("normalizer") or settings["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("the first tokenizer must be a byte-level BPE without normalizer")
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the second tokenizer must not join words")
        self.a_size = np.array(_byte_level_sizes(self.a))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.n_ids = max(len(self.a_size), len(self.b_size))
        # How a token is written: after another of its side, after the other side, or first in its group.
        self.written = [before + str(i) for before in ",|;" for i in range(self.n_ids)]
        self.blank = [self.b.piece_to_id("▁")]

    def align(self, pieces: list[str]) -> None:
        """Set, for the pieces: ``faithful``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``texts``, and all ``links`` in a row."""
        texts = [" " + p for p in pieces]
        sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
        ids, lengths = (array("i"), array("i")), ([], [])
        # An encoding takes much more room than its ids, so few are held at once.
        for i in range(0, len(texts), 4096):
            a = (e.ids for e in self.a.encode_batch(texts[i : i + 4096], add_special_tokens=False))
            # The second tokenizer adds the blank itself, but not to an empty text.
            b = (found or self.blank for found in self.b.encode(pieces[i : i + 4096], num_threads=1))
            for side, encoded in enumerate((a, b)):
                for tokens in encoded:
                    ids[side].extend(tokens)
                    lengths[side].append(len(tokens))
        flat = [np.frombuffer(side, np.int32).astype(np.int64) for side in ids]
        owner = [np.repeat(np.arange(len(texts)), side) for side in lengths]
        widths = [self.a_size[flat[0]], self.b_size[flat[1]]]
        self.faithful = np.logical_and(*[np.bincount(o, w, len(texts)) == sizes for o, w in zip(owner, widths)])
        if b"".join(map(self.b_bytes.__getitem__, flat[1])) != "".join(texts).encode():
            cut = np.split(flat[1], np.cumsum(lengths[1])[:-1])
            self.faithful &= np.fromiter((b"".join(map(self.b_bytes.__getitem__, found)) == t.encode() for t, found in zip(texts, cut)), bool, len(texts))
        if not self.faithful.all():
            kept = [self.faithful[o] for o in owner]
            flat, owner, widths = [[x[k] for x, k in zip(xs, kept)] for xs in (flat, owner, widths)]
        (a, b), (a_of, b_of) = flat, owner
        a_end, b_end = map(np.cumsum, widths)
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        partners = np.bincount(b_group, minlength=len(cuts))
        fan = partners[a_group]
        self.links = np.repeat(a << 32, fan) | b[_ranges((np.cumsum(partners) - partners)[a_group], fan)]
        self.n_a, self.n_b = np.bincount(a_of, minlength=len(texts)), np.bincount(b_of, minlength=len(texts))
        last = np.ones(len(a), bool)
        last[:-1] = a_group[1:] != a_group[:-1]
        self.n_groups = np.bincount(a_of[last], minlength=len(texts))
        self.n_links = np.bincount(a_of, fan, len(texts)).astype(np.int64)
        self._describe(a, b, a_group, b_group, a_of, b_of)

    def _describe(self, a, b, a_group, b_group, a_of, b_of) -> None:
        """``texts``: the groups of each piece, as ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        ids, side = np.concatenate([a, b])[order], np.concatenate([a_group * 2, b_group * 2 + 1])[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = side[1:] != side[:-1]
        before = np.where(fresh, np.where(side % 2 == 0, 2, 1), 0)
        written = list(map(self.written.__getitem__, (before * self.n_ids + ids).tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        self.texts = ["".join(written[i:j])[1:] for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def piece_aligner(definition: str, model: bytes) -> PieceAligner:
    """One aligner per worker process and pair of tokenizers."""
    return PieceAligner(definition, model)


class PairBitmaps:
    """The bitmaps of the pairs in one block of documents.

    A mask covers 64 documents. Its place is their number times 64, plus 0 for "holds the pair" or ``k`` for the
    binary digit ``k - 1`` of the links beyond the first.
    """

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, pair: np.ndarray, slot: np.ndarray, times: np.ndarray) -> None:
        """Take pairs with their document and number of links; sorted by pair and slot, none twice."""
        bit = np.uint64(1) << (slot % 64).astype(np.uint64)
        place, more, digit = slot // 64 * 64, times - 1, 0
        self._keep(pair, place, bit)
        while more.any():
            digit += 1
            odd = more % 2 == 1
            self._keep(pair[odd], place[odd] + digit, bit[odd])
            more = more // 2

    def _keep(self, pair: np.ndarray, place: np.ndarray, bit: np.ndarray) -> None:
        if len(pair):
            first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])]))
            self.parts.append((pair[first], place[first].astype(np.int32), np.bitwise_or.reduceat(bit, first)))
            self.size += len(first)

    def rows(self) -> dict[str, pa.Array]:
        """One row per pair; masks of the same place are merged."""
        pair, place, mask = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((place, pair))
        pair, place, mask = pair[order], place[order], mask[order]
        first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])]))
        pair, place, mask = pair[first], place[first], np.bitwise_or.reduceat(mask, first)
        start = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        held, digit = np.bitwise_count(mask).astype(np.int64), place % 64
        offsets = pa.array(np.append(start, len(pair)).astype(np.int32))
        return {
            "a_id": pa.array((pair[start] >> 32).astype(np.int32)),
            "b_id": pa.array((pair[start] & 0xFFFFFFFF).astype(np.int32)),
            "n_docs": pa.array(np.add.reduceat(np.where(digit == 0, held, 0), start)),
            "n_pair_links": pa.array(np.add.reduceat(held << np.maximum(digit - 1, 0), start)),
            "at": pa.ListArray.from_arrays(offsets, pa.array(place)),
            "masks": pa.ListArray.from_arrays(offsets, pa.array(mask.view(np.int64))),
        }


def _batches(texts: list[str | None], size: int = BATCH_PIECES) -> Iterator[list[list[str]]]:
    """The pieces of each text, in lists of texts with about ``size`` pieces."""
    batch, n = [], 0
    for text in texts:
        batch.append(_CUT.split(text) if text else [])
        n += len(batch[-1])
        if n >= size:
            yield batch
            batch, n = [], 0
    if batch:
        yield batch


def _align_texts(aligner: PieceAligner, texts: list[list[str]], first_slot: int, bitmaps: PairBitmaps) -> dict[str, np.ndarray | list[str]]:
    """Align texts given in pieces: their figures, with their links added to ``bitmaps``."""
    numbers: dict[str, int] = {}
    stream = [[numbers.setdefault(p, len(numbers)) for p in pieces] for pieces in texts]
    aligner.align(list(numbers))
    n = len(texts)
    piece = np.fromiter(chain.from_iterable(stream), np.int64)
    text = np.repeat(np.arange(n), list(map(len, stream)))
    broken = np.bincount(text[~aligner.faithful[piece]], minlength=n) > 0
    held, times = np.unique((text * len(numbers) + piece)[~broken[text]], return_counts=True)
    text, piece = np.divmod(held, max(len(numbers), 1))
    figures = {name: np.bincount(text, getattr(aligner, name)[piece] * times, n).astype(np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    figures["groups"] = ["" if bad else ";".join(map(aligner.texts.__getitem__, pieces)) for bad, pieces in zip(broken, stream)]
    codes, code = np.unique(aligner.links, return_inverse=True)
    starts = np.cumsum(aligner.n_links) - aligner.n_links
    at = 0
    while at < len(piece):
        # Whole texts only, so that each pair comes once for each text.
        end = np.searchsorted(text, text[min(at + SPREAD_PIECES, len(text)) - 1], "right")
        fan = aligner.n_links[piece[at:end]]
        key = code[_ranges(starts[piece[at:end]], fan)] * n + np.repeat(text[at:end], fan)
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        pair, owner = np.divmod(key[first], n)
        bitmaps.add(codes[pair], owner + first_slot, np.add.reduceat(np.repeat(times[at:end], fan)[order], first))
        at = end
    return figures


def alignment_rows(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Rows of two kinds from one pass over ``documents (doc_id, text)``: documents, and postings of linked pairs.

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A), ``model`` the bytes of a sentencepiece BPE model
    (B); both have the size of their vocabulary and travel with the tasks. A reads each text with a blank in front.

    A document has a ``slot``, its place in ``block``, its numbers of tokens, groups and links, and ``groups`` as
    ``a1,a2|b1;a3|b2,b3``. A null or empty text, and one that B does not give back byte by byte, has no
    tokens. A posting has ``a_id``, ``b_id`` and no slot: the pair's bitmap in its block, and its documents and links
    there. ``groups`` can be longer than the text, so drop what is not needed before writing the rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), *StructType.fromDDL(_ROW)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = piece_aligner(*shared.value)
        block, slot, bitmaps = TaskContext.get().partitionId() << 24, 0, PairBitmaps()
        arrow = None

        def rows(columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow)

        for batch in batches:
            arrow = arrow or _arrow_schema(batch.schema.field("doc_id").type)
            at = 0
            for texts in _batches(batch.column("text").to_pylist()):
                for i in range(0, len(texts), BLOCK_DOCUMENTS):
                    part = texts[i : i + BLOCK_DOCUMENTS]
                    if slot and (slot + len(part) > BLOCK_DOCUMENTS or bitmaps.size > BLOCK_MASKS):
                        if bitmaps.size:
                            yield rows(bitmaps.rows())
                        block, slot, bitmaps = block + 1, 0, PairBitmaps()
                    figures = _align_texts(aligner, part, slot, bitmaps)
                    yield rows({"doc_id": batch.column("doc_id").slice(at, len(part)), "slot": np.arange(slot, slot + len(part)), **figures})
                    slot, at = slot + len(part), at + len(part)
        if bitmaps.size:
            yield rows(bitmaps.rows())

    return documents.select("doc_id", "text").mapInArrow(align, schema)


def _arrow_schema(doc_id: pa.DataType) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([("doc_id", doc_id), *[(name, types[kind]) for name, kind in map(str.split, _ROW.split(", "))]])


def pair_counts(rows: DataFrame) -> DataFrame:
    """``(a_id, b_id, n_docs, n_links, is_best)`` for every pair of linked tokens in written alignment rows.

    ``is_best`` marks the partners of an A token that most documents hold; several can tie. An A token has at most as
    many partners as B has tokens.
    """
    counts = rows.where("a_id is not null").groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_pair_links").alias("n_links"))
    return counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id")))


def document_scores(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(block, slot, n_best, count_sum)``: each document's links to best partners, and its links' document counts added up.

    ``pairs`` is a written table of :func:`pair_counts`. Documents without links are absent.
    """
    postings = rows.where("a_id is not null").select("block", "a_id", "b_id", "at", "masks")
    scored = postings.join(shared_side(pairs.select("a_id", "b_id", "n_docs", "is_best"), 40), ["a_id", "b_id"]).drop("a_id", "b_id")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("at").value_lengths().to_numpy()
            at, masks = batch.column("at").flatten().to_numpy(), batch.column("masks").flatten().to_numpy()
            blocks, count, best = [np.repeat(batch.column(c).to_numpy(zero_copy_only=False), lengths) for c in ("block", "n_docs", "is_best")]
            times = np.int64(1) << np.maximum(at % 64 - 1, 0).astype(np.int64)
            mask, bit = np.nonzero(np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(-1, 64))
            slot = at[mask] // 64 * 64 + bit
            for block in np.unique(blocks).tolist():
                total = sums.setdefault(block, np.zeros((3, BLOCK_DOCUMENTS), np.int64))
                here = blocks[mask] == block
                for row, value in enumerate((times * best, times * count, times)):
                    np.add.at(total[row], slot[here], value[mask[here]])
        for block, total in sums.items():
            slot = np.flatnonzero(total[2])
            yield pa.RecordBatch.from_pydict({"block": np.full(len(slot), block), "slot": slot.astype(np.int32), "n_best": total[0, slot], "count_sum": total[1, slot]})

    return scored.repartition("block").mapInArrow(add_up, "block long, slot int, n_best long, count_sum long")


def read_tokenizers(folder: str) -> tuple[str, bytes]:
    """The two tokenizers' files in ``folder``."""
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        return a.read(), b.read()


def token_alignment_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Figures of every document's alignment, with a digest of its groups; the tokenizers' folder defaults to ``TOKENIZER_DIR``."""
    tables = RoundTables(spark, "alignment")
    rows = alignment_rows(read_table(spark, folder, "documents"), *read_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = tables.keep(rows.withColumn("groups_sha256", digest).drop("groups"))
    scores = document_scores(rows, tables.keep(pair_counts(rows)))
    documents = rows.where("slot is not null").select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return documents.join(scores, ["block", "slot"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *counts, "groups_sha256")
