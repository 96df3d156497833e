"""Periodic runs of words: stretches that repeat themselves, as broken scrapers and looping models leave them.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbour extends.
Runs are caught while words are appended. For every power of two B there is a catcher: the last completed block
of B words. An appended word completes one window of B words on each level; if that window equals the
level's catcher, the text repeats itself at their distance, which reports a square. Reported squares are
extended as far as the repetition goes, which merges all squares of a run into one. A word costs one comparison per
level, so a text of n words takes n log n steps, also where it consists of nothing but repetitions. The comparisons of
many appended words do not depend on each other and are made together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

# Words that are searched together; a longer text is searched whole.
STRETCH_WORDS = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each number."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * _FACTOR
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


class WordStretch:
    """Words, given as numbers, with sums that compare any two stretches of equal length in one step."""

    def __init__(self, words: np.ndarray, exact: bool = False):
        self.words = words
        self.exact = exact
        self.n = len(words)
        self.powers = np.full(self.n + 1, _FACTOR, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_scrambled(words) * self.powers[:-1], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """One value for each window of ``size`` words; equal windows have equal values."""
        return (self.sums[size:] - self.sums[:-size]) * self.powers[self.n : size - 1 : -1]

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``left`` and ``right`` (left < right) on, forwards (1) or backwards (-1)."""
        agree = np.zeros(len(left), np.int64)
        if self.exact:
            for i, (a, b) in enumerate(zip(left, right)):
                one, other = (self.words[a : a + self.n - b], self.words[b:]) if step > 0 else (self.words[:a][::-1], self.words[b - a : b][::-1])
                differ = one != other
                agree[i] = differ.argmax() if differ.any() else len(differ)
            return agree
        size = 1 << max(self.n, 1).bit_length()
        while size := size >> 1:
            a, b = (left + agree, right + agree) if step > 0 else (left - agree - size, right - agree - size)
            inside = np.flatnonzero((a >= 0) & (b + size <= self.n))
            a, b = a[inside], b[inside]
            same = (self.sums[a + size] - self.sums[a]) * self.powers[b - a] == self.sums[b + size] - self.sums[b]
            agree[inside[same]] += size
        return agree


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, exact: bool = False) -> np.ndarray:
    """All runs of at least ``min_words`` words and ``min_repeats`` periods, as rows (start, length, period).

    Sorted by start, then period. ``min_repeats`` is 3 at least: two periods need not hold a whole block of their
    level. Runs found by sums are compared word by word; should one differ, all are sought again with ``exact``, which
    compares words where sums did.
    """
    if min_repeats < 3:
        raise ValueError("runs are found from three repeats on")
    text = WordStretch(words, exact)
    found = np.empty((0, 3), np.int64)
    # A run of period q holds a whole block, and its copy q words on, on the level with B <= q < 2 B. The first
    # level also serves all shorter periods.
    size = 1 << (((min_words * (min_repeats - 1) // min_repeats + 1) // 2).bit_length() - 1) if min_words > 1 else 1
    shortest = 1
    while size + shortest <= text.n:
        block, window = _caught(text.windows(size), size, shortest)
        if len(found):
            # Inside a known run of smaller period there are only multiples of that period.
            reach = np.zeros(text.n, np.int64)
            np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
            new = np.maximum.accumulate(reach)[block] < window + size
            block, window = block[new], window[new]
        if exact:
            equal = np.array([np.array_equal(words[a : a + size], words[b : b + size]) for a, b in zip(block, window)], bool)
            block, window = block[equal], window[equal]
        start = block - text.common(block, window, -1)
        end = window + size + text.common(block + size, window + size, 1)
        period = window - block
        long = end - start >= np.maximum(min_words, min_repeats * period)
        runs = np.unique(np.column_stack([start, end - start, period])[long], axis=0)
        # A run is also reported at multiples of its period; the smallest comes first.
        first = np.ones(len(runs), bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        found = np.concatenate([found, runs[first]])
        shortest = size = size * 2
    for start, length, period in found:
        if not np.array_equal(words[start : start + length - period], words[start + period : start + length]):
            return find_runs(words, min_words, min_repeats, exact=True)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _caught(windows: np.ndarray, size: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and of equal windows ``shortest`` to ``2 * size - 1`` words after them."""
    n_blocks = -(-len(windows) // size)
    rows = np.zeros(n_blocks * size, np.uint64)
    rows[: len(windows)] = windows
    rows = rows.reshape(n_blocks, size)
    catchers = rows[:, :1]
    block, offset = np.nonzero(rows[1:] == catchers[:-1])
    starts, hits = block * size, (block + 1) * size + offset
    if shortest < size:
        block, offset = np.nonzero(rows[:, shortest:] == catchers)
        starts, hits = np.concatenate([starts, block * size]), np.concatenate([hits, block * size + offset + shortest])
    inside = hits < len(windows)
    return starts[inside], hits[inside]


def _stretches(texts: list[list[bytes]]):
    """Groups of whole texts of about ``STRETCH_WORDS`` words: (first text, texts)."""
    first = size = 0
    for i, words in enumerate(texts):
        if i > first and size + len(words) > STRETCH_WORDS:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(words)
    yield first, texts[first:]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    runs = []
    for _, group in _stretches(texts):
        numbers = _Numbers()
        # A number of its own after each text keeps repetitions from crossing into the next.
        words = np.fromiter((x for i, text in enumerate(group) for x in (*map(numbers.__getitem__, text), -2 - i)), np.int64)
        starts = np.cumsum([0] + [len(text) + 1 for text in group])
        found = find_runs(words, min_words, min_repeats)
        at = np.searchsorted(found[:, 0], starts)
        runs += [found[a:b] - (s, 0, 0) for a, b, s in zip(at, at[1:], starts)]
    return runs


def _without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``documents (doc_id, text)``.

    ``runs`` lists each run's ``start`` (word number from 0), ``length`` and ``period`` in words, by start and period.
    ``collapsed`` is the text with one blank between words and only the first period of each run. Words are
    separated by ASCII white space. A null or blank text has no words and no runs; repeated rows stay repeated, and
    other columns are ignored.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def catch(texts: pd.Series) -> pd.DataFrame:
        words = [(text or b"").split() for text in texts]
        runs = text_runs(words, min_words, min_repeats)
        columns = {name: [r[:, i] for r in runs] for i, name in enumerate(("starts", "lengths", "periods"))}
        return pd.DataFrame(columns | {"collapsed": list(map(_without_repeats, words, runs))})

    caught = documents.select("doc_id", catch(F.col("text").cast("binary")).alias("c"))
    runs = F.arrays_zip(F.col("c.starts").alias("start"), F.col("c.lengths").alias("length"), F.col("c.periods").alias("period"))
    return caught.select("doc_id", runs.alias("runs"), F.col("c.collapsed").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each row of :func:`periodic_runs`: its strongest run, and digests to compare results by.

    The strongest run has the most periods, the earliest of several. Without a run its columns are null.
    """
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.col("runs")[0],
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
