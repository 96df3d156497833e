"""SimHash groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from odflow.llm.common import text_pieces
from odflow.llm.simhash import distinct_documents, near_duplicates, shard_links, similar_links
from tests.llm.conftest import ODD_TEXTS, prose


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(prints))]


def test_groups_equal_those_of_all_pairs(spark, odd_documents):
    base = prose(400, 3).split()
    near = [(1000 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 400, 20)]
    documents = odd_documents.unionByName(spark.createDataFrame(near, "doc_id long, text string"), allowMissingColumns=True)
    rows = [r for r in documents.select("doc_id", "text").distinct().collect() if r.doc_id is not None]
    rows.sort()
    prints = [_fingerprint(r.text) for r in rows]
    want = {r.doc_id: (f"{p:016x}", rows[c].doc_id) for r, p, c in zip(rows, prints, _components(prints, 4))}
    got = near_duplicates(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == want
    kept = distinct_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c} | {None}
    assert near_duplicates(documents.limit(0)).count() == 0


def test_rows_without_id_link_others(spark):
    base = prose(150, 3).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 150, 2)]
    prints = [_fingerprint(t) for t in texts]
    apart = lambda i, j: (prints[i] ^ prints[j]).bit_count()
    n = range(len(texts))
    left, middle, right = next((i, j, k) for j in n for i in n for k in n if 0 < apart(i, j) <= 4 and 0 < apart(j, k) <= 4 < apart(i, k))
    documents = spark.createDataFrame([(7, texts[left]), (None, texts[middle]), (9, texts[right]), (None, prose(90, 8))], "doc_id long, text string")
    got = near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (9, 7)]


def _dense(n, seed):
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flipped = [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for _ in range(n)]
    return sorted({*flipped, *(rng.getrandbits(64) for _ in range(n))})


def test_tree_search_links_what_all_pairs_link():
    prints = _dense(900, 1)
    left, right = shard_links(np.array(prints, np.uint64), np.arange(len(prints)), 4)
    assert len(left) < len(prints)
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in zip(left.tolist(), right.tolist()):
        assert (prints[a] ^ prints[b]).bit_count() <= 4
        a, b = sorted((root(a), root(b)))
        label[b] = a
    assert [root(i) for i in range(len(prints))] == _components(prints, 4)


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr("odflow.llm.simhash.PART_SIZE", 50)
    prints = _dense(300, 2)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "print long, id long")
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for r in similar_links(frame).collect():
        a, b = sorted((root(r.src), root(r.dst)))
        label[b] = a
    assert [root(i) for i in range(len(prints))] == _components(prints, 4)


def test_pieces_join_to_the_text():
    for text in [*ODD_TEXTS, prose(3000, 9), "a  \n b" * 50]:
        for size in (1, 7, 1000):
            pieces = list(text_pieces(text, size))
            assert "".join(pieces) == (text or "")
            assert [w for p in pieces for w in p.split()] == (text or "").split()
