"""Sharding, packing, token counts, archives and licence scans."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from odflow.llm.licenses import file_licences
from odflow.llm.packing import best_fit, pack_documents
from odflow.llm.sharding import edit_slot_map, shard_documents
from odflow.llm.tokens import TOKENIZER_FILE, token_counts
from odflow.llm.warc import read_archive, resolved_records, write_archive
from odflow.session import fresh_dir
from tests.llm.conftest import ODD_TEXTS, prose


def test_shards_are_even_and_places_have_no_gaps(spark, odd_documents):
    # A third of all bytes is one text, which must be spread.
    rows = [(i, prose(40 + i % 50, i)) for i in range(2000)] + [(5000 + i, prose(60, 1)) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = shard_documents(documents, fresh_dir(spark, "test-slots")).collect()
    sizes, places = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        places[r.shard].append(r.place)
    assert max(sizes.values()) < 1.05 * min(sizes.values()) and len(sizes) == 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    texts = dict(rows)
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
    shards = defaultdict(set)
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == 1
    folder = fresh_dir(spark, "test-slots")
    assert shard_documents(odd_documents, folder).count() == odd_documents.count()
    assert shard_documents(odd_documents, folder, shards=9, version=2).count() == odd_documents.count()
    assert shard_documents(odd_documents.limit(0), fresh_dir(spark, "test-slots")).count() == 0


def test_equal_texts_that_fit_a_shard_stay_together(spark):
    rows = [(i, prose(60, i)) for i in range(900)] + [(5000 + i, prose(60, 1)) for i in range(100)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), fresh_dir(spark, "test-slots")).collect()
    assert len({r.shard for r in got if r.doc_id >= 5000}) == 1
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.place)
    assert len(places) == 8 and all(sorted(p) == list(range(len(p))) for p in places.values())


def test_editing_the_map_moves_few_slots():
    sizes = {s: 100 + s % 37 for s in range(4096)}
    before = edit_slot_map(sizes, 8)
    assert edit_slot_map(sizes, 8, before) == before
    after = edit_slot_map(sizes, 9, before)
    moved = [s for s in sizes if before[s] != after[s]]
    assert len(moved) < 4096 / 9 * 1.1
    loads = Counter()
    for s, shard in after.items():
        loads[shard] += sizes[s]
    assert max(loads.values()) < 1.01 * min(loads.values())


def _naive_best_fit(sizes, sources, clusters, capacity):
    """Bins by a scan of all of them; of equally tight ones, that which reached its free space first."""
    bins, placed, clock = [], [None] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [b for b in bins if b["free"] >= sizes[i] and not (sources[i] is not None and sources[i] in b["s"]) and not (clusters[i] is not None and clusters[i] in b["c"])]
        b = min(fits, key=lambda b: (b["free"], b["since"])) if fits else None
        if b is None:
            b = {"free": capacity, "s": set(), "c": set(), "id": len(bins)}
            bins.append(b)
        placed[i] = (b["id"], capacity - b["free"])
        clock += 1
        b["free"] -= sizes[i]
        b["since"] = clock
        b["s"].add(sources[i])
        b["c"].add(clusters[i])
    return placed


def test_best_fit_equals_a_scan_of_all_bins():
    sizes = [1 + i * 7919 % 97 for i in range(600)]
    sources = [None if i % 11 == 0 else i % 5 if i % 3 else 0 for i in range(600)]
    clusters = [i // 4 if i % 2 else None for i in range(600)]
    assert best_fit(sizes, sources, clusters, 100) == _naive_best_fit(sizes, sources, clusters, 100)


def test_packing_keeps_every_word_once(spark, odd_documents):
    documents = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = pack_documents(documents, capacity=64).collect()
    length, packs = Counter(), defaultdict(list)
    for r in got:
        length[r.doc_id] += r.size
        packs[r.pack_id].append(r)
    rows = {r.doc_id: r for r in documents.collect()}
    ascii_words = lambda t: len((t or "").encode().split())
    assert length == {i: ascii_words(r.text) + 1 for i, r in rows.items()}
    for pieces in packs.values():
        pieces.sort(key=lambda r: r.offset)
        assert all(a.offset + a.size == b.offset for a, b in zip(pieces, pieces[1:])) and pieces[-1].offset + pieces[-1].size <= 64
        assert len({rows[r.doc_id].source for r in pieces}) == len(pieces)
    assert pack_documents(odd_documents).select("doc_id").distinct().count() == odd_documents.select("doc_id").distinct().count()
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_near_copies_are_packed_apart(spark):
    texts = [prose(400, i // 3).split() for i in range(30)]
    for i, words in enumerate(texts):
        words[-1] = f"end{i % 3}"
    # The last document of each three has no id.
    rows = [(None if i % 3 == 2 else i, " ".join(words), f"src{i}") for i, words in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packs = defaultdict(list)
    for r in pack_documents(documents).collect():
        packs[r.pack_id].append(r.doc_id)
    assert sum(map(len, packs.values())) == 30
    groups = [[i // 3 for i in ids if i is not None] for ids in packs.values()]
    assert all(len(set(g)) == len(g) for g in groups)


def test_token_counts_equal_the_tokenizer(spark, odd_documents):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, TOKENIZER_FILE)
    strange = ["it's we'll 'tis ''s  x", "a\r\n\r\n  b\t\tc ", "Ⅷ ½ ٣ 12 3a_b", "\x1c\x1d a\x85b\u2028c", "e\u0301 가나 漢字かな", "<|endoftext|", " " * 300 + "x"]
    documents = odd_documents.unionByName(spark.createDataFrame([(500 + i, t) for i, t in enumerate(strange)], "doc_id long, text string"), allowMissingColumns=True)
    with open(path, encoding="utf-8") as file:
        got = token_counts(documents, file.read()).collect()
    tokenizer = Tokenizer.from_file(path)
    want = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in documents.collect()]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:3] for r in got), key=key) == sorted(want, key=key)
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


def test_archive_round_trip(spark):
    long = prose(50, 1) + "\r\n\r\nWARC/1.1\r\n" + prose(50, 2)
    htmls = [long, "é" * 60, long, "short", "short", None, "", "é" * 60, prose(20_000, 3), long]
    rows = [(10 - i, None if i == 4 else f"http://x/{i}\r\ny", h, "x") for i, h in enumerate(htmls)] + [(None, "u", long, "x"), (None, "u", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = fresh_dir(spark, "test-archive")
    write_archive(pages, path)
    got = resolved_records(read_archive(spark, path)).collect()
    first = {}
    for i, _, h, _ in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(first.get(h, i), i)
    want = []
    for i, _, h, _ in rows:
        data = (h or "").encode()
        refers = first[h] if h in first and first[h] != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    payloads = {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, path, payloads=True).where("record_type = 'response'").collect() if r.page_id}
    assert all(payloads[i] == (h or "") for i, _, h, _ in rows if i in payloads) and len(payloads) == 7
    empty = fresh_dir(spark, "test-archive")
    write_archive(pages.limit(0), empty)
    assert read_archive(spark, empty).count() == 0


def test_licences_are_found_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (2, "a/b/c/code.txt", prose(50, 1)),
        (3, "a/b/own.txt", prose(50, 2) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(50, 3)),
        (4, "a/b/d/copying.md", "Licensed under CC BY-NC 4.0."),
        (5, "a/b/d/e.txt", None),
        (6, "ab/x.txt", ""),
        (7, None, "Released under the MIT License."),
        (8, "x.txt", "Nobody has permission to walk on the grass near the old mill"),
        (None, None, None),
        (2, "a/b/c/code.txt", prose(50, 1)),
        (9, "q/y.txt", "This work is licensed under the GNU General Public License, version 3."),
    ]
    files = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, path string, text string, dir string")
    got = sorted(((r.doc_id or 0, r.licence, r.basis, r.licence_dir) for r in file_licences(files).collect()), key=str)
    want = [
        (0, None, None, None), (1, "MIT", "notice", None), (2, "MIT", "inherited", "a"), (2, "MIT", "inherited", "a"), (3, "Apache-2.0", "notice", None),
        (4, "CC-BY-NC-4.0", "notice", None), (5, "CC-BY-NC-4.0", "inherited", "a/b/d"), (6, None, None, None), (7, "MIT", "notice", None), (8, None, None, None), (9, "GPL-3.0", "notice", None),
    ]
    assert got == sorted(want, key=str)
    assert file_licences(files.limit(0)).count() == 0
