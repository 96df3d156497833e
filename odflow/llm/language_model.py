"""Katz backoff language model, trained on a part of the documents and used to score all of them.

The probability of a word after its history is its count, discounted by Good and Turing's estimate, over the history's. An
unseen word takes what the discounts left, in proportion to its probability after the history without its first
word. The backoff weight of a history is what is left over the shorter history's mass of the words not seen
here, so that the probabilities of all known words and one for unknown words sum to exactly 1.

Documents are numbered into blocks of some million words. What the model learns of an n-gram lies in tables that are
partitioned by the n-gram's hash: a block sends the hashes of its distinct n-grams with their counts, and gets back
their sums over all blocks in the same order. A frequent n-gram thus comes once from each block. The same
exchange adds up the discounted mass of each history. Blocks then evaluate their words from the answers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from odflow.session import RoundTables
from odflow.sources.tables import read_table

# Longest n-gram, and the counts up to which Good and Turing's discounts apply.
ORDER = 2
DISCOUNTED = 5

# Words after which a worker starts a new block, and hashes that meet in one group on average.
BLOCK_WORDS = 3 << 19
BUCKET_KEYS = 1 << 20

# Numbers and hashes of the marks around a text. The begin only serves as history.
BEGIN, END = 0, 1
_MARKS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_SUMS = "level int, bucket int, block long, first array<double>, second array<double>, owned binary, figures array<long>"
_PARTS = "level int, bucket int, block long, keys binary, first array<double>, second array<double>"


def _number_documents(documents: DataFrame) -> DataFrame:
    """Blocks of documents: ids, which of them train, hashes of the distinct words, and all texts as word numbers."""
    schema = StructType([StructField("doc_ids", ArrayType(documents.schema["doc_id"].dataType)), *StructType.fromDDL("block long, n_words long, trains array<boolean>, words binary, texts binary")])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        ids, trains, numbers, texts, n = [], [], {}, [], 0

        def row() -> pa.RecordBatch:
            words = np.concatenate([_MARKS, np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))])
            columns = [pa.array([ids], pa.list_(id_type)), [block], [n], [trains], [words.tobytes()], [zlib.compress(np.concatenate(texts).tobytes(), 1)]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text, train in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "trains"))):
                found = [numbers.setdefault(w, len(numbers) + 2) for w in (text or b"").lower().split()]
                texts.append(np.array([BEGIN, *found, END], np.int32))
                ids.append(doc_id)
                trains.append(train)
                n += len(found) + 1
                if n >= BLOCK_WORDS:
                    yield row()
                    block, ids, trains, numbers, texts, n = block + 1, [], [], {}, [], 0
        if ids:
            yield row()

    return documents.select("doc_id", F.col("text").cast("binary").alias("text"), "trains").mapInArrow(number, schema)


class Discounts:
    """Discounted counts of one length of n-gram, from how many n-grams have each small count."""

    def __init__(self, figures: list[int]):
        self.n_grams, self.total, *of_count = figures
        n = np.array(of_count, float)
        self.kept = np.arange(1, DISCOUNTED + 1) - 0.5
        r = np.arange(1, DISCOUNTED + 1)
        if n.all():
            common = (DISCOUNTED + 1) * n[-1] / n[0]
            ratio = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common) if common != 1 else np.zeros(DISCOUNTED)
            # Few n-grams give uneven estimates; then half a count is taken off instead.
            if ((ratio > 0) & (ratio < 1)).all():
                self.kept = ratio * r
        # Counts above the discounted ones stay as they are.
        self.mass = self.total - float((n[:-1] * (r - self.kept)).sum())

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        small = np.clip(counts, 1, DISCOUNTED).astype(np.int64)
        return np.where(counts > DISCOUNTED, counts, np.where(counts > 0, self.kept[small - 1], 0.0))


def _room(count: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """What counts are divided by: their sum, or one more where no discount leaves room for unseen words."""
    return np.where(count - mass > 1e-9 * count, count, count + 1)


class Block:
    """The n-grams of one block of documents, each distinct one once per length."""

    def __init__(self, row: dict, order: int, n_buckets: int):
        self.id, self.order, self.n_buckets = row["block"], order, n_buckets
        texts = np.frombuffer(zlib.decompress(row["texts"]), np.int32)
        words = np.frombuffer(row["words"], np.uint64)[texts]
        self.scored = texts != BEGIN
        self.document = np.cumsum(~self.scored) - 1
        trains = np.array(row["trains"], bool)[self.document]
        self.at, self.keys, self.n, self.last, self.history, self.shorter = {}, {}, {}, {}, {}, {}
        key = words
        for k in range(1, order + 1):
            if k > 1:
                before = np.roll(key, 1)
                key = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words
                key = np.where(self.scored, key ^ (key >> np.uint64(32)), _MARKS[BEGIN])
            self.keys[k], place, self.at[k] = np.unique(key, return_index=True, return_inverse=True)
            self.n[k] = np.bincount(self.at[k], trains, len(place))
            self.last[k] = self.scored[place]
            if k > 1:
                self.history[k], self.shorter[k] = self.at[k - 1][place - 1], self.at[k - 1][place]

    def parts(self, level: int, keys: np.ndarray, first: np.ndarray, second: np.ndarray | None = None) -> Iterator[dict]:
        """Values of keys, a row for each bucket."""
        bucket = (keys % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for b, own in zip(*_split(bucket[order], order)):
            yield {"level": level, "bucket": b, "block": self.id, "keys": keys[own].tobytes(), "first": first[own], "second": None if second is None else second[own]}

    def take(self, answers: list[dict]) -> None:
        """Sums from the exchange: counts at positive levels, masses of histories at negative ones."""
        self.counts, self.owned, self.mass = {}, {}, {}
        for level in {a["level"] for a in answers}:
            rows = sorted((a for a in answers if a["level"] == level), key=lambda a: a["bucket"])
            keys = self.keys[level if level > 0 else -level - 1]
            place = np.argsort((keys % np.uint64(self.n_buckets)).astype(np.int64), kind="stable")
            ordered = lambda parts: np.concatenate(parts)[np.argsort(place)]
            if level > 0:
                self.counts[level] = ordered([a["first"] for a in rows])
                self.owned[level] = ordered([np.frombuffer(a["owned"], bool) for a in rows])
            else:
                self.mass[-level] = [ordered([a[c] for a in rows]) for c in ("first", "second")]

    def probabilities(self, k: int, discounts: dict[int, Discounts]) -> np.ndarray:
        """Probability of the last word of each distinct n-gram after the words before it."""
        counts, kept = self.counts[k], discounts[k](self.counts[k])
        if k == 1:
            total, mass = np.array(float(discounts[1].total)), np.array(discounts[1].mass)
            room = _room(total, mass)
            return np.where(counts > 0, kept, room - mass) / room
        history, (mass, lower) = self.history[k], self.mass[k]
        before = self.counts[k - 1]
        room = np.maximum(_room(before, mass), 1)
        weight = np.where(before > 0, (room - mass) / room / np.maximum(1 - lower, 1e-300), 1.0)
        return np.where(counts > 0, kept / room[history], weight[history] * self.probabilities(k - 1, discounts)[self.shorter[k]])

    def masses(self, k: int, discounts: dict[int, Discounts]) -> Iterator[dict]:
        """For each history of n-grams of length ``k``: discounted counts, and the shorter history's share of the same words.

        An n-gram that several blocks hold is added by the one that owns it.
        """
        own = self.owned[k] & self.last[k] & (self.counts[k] > 0)
        history, n = self.history[k][own], len(self.keys[k - 1])
        kept = np.bincount(history, discounts[k](self.counts[k][own]), n)
        lower = np.bincount(history, self.probabilities(k - 1, discounts)[self.shorter[k][own]], n)
        return self.parts(-k, self.keys[k - 1], kept, lower)

    def scores(self, discounts: dict[int, Discounts]) -> dict[str, np.ndarray]:
        """Per document: tokens, known ones, the add-one unigram score and the model's."""
        at, n = self.at[1], self.document[-1] + 1
        add = lambda values: np.bincount(self.document[self.scored], values[self.scored], n)
        base = np.log10((self.counts[1] + 1) / (discounts[1].total + discounts[1].n_grams + 1))
        with np.errstate(divide="ignore"):
            model = np.log10(self.probabilities(self.order, discounts))
        return {"n_tokens": add(np.ones(len(at))).astype(np.int64), "n_known": add((self.counts[1] > 0)[at] * 1.0).astype(np.int64), "base_score": add(base[at]), "score": add(model[self.at[self.order]])}


def _split(sorted_values: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct values, and the ``rows`` of each."""
    values, start = np.unique(sorted_values, return_index=True)
    return values.tolist(), np.split(rows, start[1:])


def _rows(rows: Iterator[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _sum_over_blocks(parts: DataFrame) -> DataFrame:
    """For each row of ``parts``, the sums of its keys' values over all blocks, in the row's order.

    ``owned`` marks the keys of which the row is the first holder. The first row of a bucket carries ``figures``: distinct keys
    with a positive sum, the total, and how many have each small count.
    """

    def add(group: pa.Table) -> pa.Table:
        rows = group.sort_by("block")
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        bounds = np.cumsum(list(map(len, keys)))[:-1]
        distinct, index, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        owned = np.zeros(len(at), bool)
        owned[index] = True
        columns = {c: rows[c].to_pylist() for c in ("level", "bucket", "block")} | {"owned": [o.tobytes() for o in np.split(owned, bounds)]}
        for c in ("first", "second"):
            values = rows[c].combine_chunks().flatten().to_numpy()
            sums = np.bincount(at, values, len(distinct)) if len(values) else None
            columns[c] = [None] * len(keys) if sums is None else np.split(sums[at], bounds)
            if c == "first":
                counts = sums[(distinct != _MARKS[BEGIN]) & (sums > 0)]
                small = np.bincount(np.minimum(counts, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
                columns["figures"] = [[len(counts), int(counts.sum()), *small.tolist()]] + [None] * (len(keys) - 1)
        schema = _arrow(_SUMS)
        return pa.Table.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    return parts.groupBy("level", "bucket").applyInArrow(add, _SUMS)


def _discounts(sums: DataFrame) -> dict[int, Discounts]:
    """Discounts for each length of n-gram; a few numbers, whatever the size of the tables."""
    figures = F.array(*[F.sum(F.col("figures")[i]) for i in range(DISCOUNTED + 3)])
    return {r.level: Discounts(r.f) for r in sums.where("figures is not null").groupBy("level").agg(figures.alias("f")).collect()}


def language_model_scores(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every row of ``documents (doc_id, text, trains)`` by a model of those that train.

    A text's tokens are its words, with A-Z in lower case and ASCII white space between them, then one end. Returns
    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``: tokens, those seen in training, all training
    tokens, and the log10 probability of the text by add-one unigrams and by Katz's model of ``order`` words.
    A null text is empty; a null in ``trains`` counts as true. Repeated rows stay repeated, and other columns
    are ignored. Words are told apart by 64-bit hashes.
    """
    tables = RoundTables(documents.sparkSession, "language-model")
    blocks = tables.keep(_number_documents(documents.withColumn("trains", F.coalesce("trains", F.lit(True)))))
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = 1 + n_words // BUCKET_KEYS
    arrow = _arrow(_PARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, order, n_buckets)
                for k in range(1, order + 1):
                    yield from _rows(block.parts(k, block.keys[k], block.n[k]), arrow).to_batches()

    answers = tables.keep(_sum_over_blocks(blocks.select("block", "trains", "words", "texts").mapInArrow(count, _PARTS)))
    discounts = _discounts(answers)
    light = blocks.select("block", "trains", "words", "texts").groupBy("block")

    def answered(own: pa.Table, sums: pa.Table) -> Block:
        block = Block(own.to_pylist()[0], order, n_buckets)
        names = ("level", "bucket", "owned")
        lists = {c: [v.values.to_numpy() if v.is_valid else None for v in sums[c]] for c in ("first", "second")}
        columns = {c: sums[c].to_pylist() for c in names} | lists
        block.take([dict(zip(columns, values)) for values in zip(*columns.values())])
        return block

    def masses(k: int):
        return lambda own, sums: _rows(answered(own, sums).masses(k, discounts), arrow)

    for k in range(2, order + 1):
        parts = light.cogroup(answers.drop("figures").groupBy("block")).applyInArrow(masses(k), _PARTS)
        answers = answers.unionByName(tables.keep(_sum_over_blocks(parts)))

    figures = "block long, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"

    def score(own: pa.Table, sums: pa.Table) -> pa.Table:
        block = answered(own, sums)
        return _rows([{"block": block.id, **block.scores(discounts)}], _arrow(figures))

    scored = light.cogroup(answers.drop("figures").groupBy("block")).applyInArrow(score, figures)
    rows = blocks.select("block", "doc_ids", "trains").join(scored, "block").select(
        F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), "trains", "n_tokens", "n_known", "base_score", "score"))
    )
    total = discounts[1].total if discounts else 0
    return rows.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them, chosen by a hash of their ids."""
    trains = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return language_model_scores(read_table(spark, folder, "documents").withColumn("trains", trains))
