"""Periodic runs against a search of every period."""

from __future__ import annotations

import numpy as np
import pytest

from odflow.llm.periodic import find_runs, periodic_runs, run_digests


def runs_of_every_period(words, min_words, min_repeats):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_words, min_repeats * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 3), (7, 3), (10, 5), (40, 4)])
def test_runs_equal_search_of_every_period(min_words, min_repeats):
    rng = np.random.default_rng(min_words * 10 + min_repeats)
    for _ in range(80):
        parts = []
        for _ in range(rng.integers(1, 6)):
            cycle = rng.integers(0, rng.integers(1, 5), rng.integers(1, 20))
            parts.append(np.tile(cycle, rng.integers(1, 12))[: rng.integers(1, 200)])
        words = np.concatenate(parts)
        if rng.random() < 0.3:
            words = np.tile(words, 4)
        assert [tuple(r) for r in find_runs(words, min_words, min_repeats).tolist()] == runs_of_every_period(words.tolist(), min_words, min_repeats)


def test_word_order_that_defeats_sums():
    # Sums modulo a power of two cannot tell this sequence (parity of the ones of each number) from its opposite.
    parity = np.array([bin(i).count("1") % 2 for i in range(1 << 11)])
    words = np.concatenate([parity, 1 - parity, parity, [5], np.tile([7, 8], 20)])
    assert [tuple(r) for r in find_runs(words).tolist()] == runs_of_every_period(words.tolist(), 24, 3)
    assert find_runs(words, exact=True).tolist() == find_runs(words).tolist()


def test_long_text_of_one_word():
    assert find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_odd_documents(spark, odd_documents):
    rows = periodic_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert by_id[0].runs == [] and by_id[0].collapsed == "" and by_id[10].collapsed == "A B c d e"


def test_collapsed_text_and_digests(spark):
    # Made-up looping output.
    loop = "so it goes on and " * 10 + "ends"
    docs = spark.createDataFrame([(1, loop), (2, loop + " x y" * 20), (3, "no loop")], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 50, 5)]
    assert found[1].collapsed == "so it goes on and ends" and found[2].collapsed == "so it goes on and ends x y"
    lines = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert (lines[2].n_runs, lines[2].start, lines[2].length, lines[2].period, lines[2].exponent_milli) == (2, 51, 40, 2, 20000)
    assert lines[3].start is None and lines[3].runs_sha256.startswith("e3b0c442")
