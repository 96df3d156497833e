"""Tokenizer alignment against whole-text encoding and plain counting."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from odflow.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, alignment_rows, pair_counts, read_tokenizers, token_alignment_job
from tests.llm.conftest import prose

HARD = ["  two  blanks ", "line\n  break\n \n x", " ▁ ", "a▁b", "x　 y 　z", "\t tab \t", "é́ ﬁ 🙂🙂", "<|endoftext|> <s> <0x41>", "don't 's", "\r\n \r\n", " ", "\x00 \x1c \x1d"]


def ends(sizes):
    total, out = 0, []
    for s in sizes:
        total += s
        out.append(total)
    return out


def plain_alignment(text, a_tok, b_tok):
    """Groups of one text, each as (A tokens, B tokens), from encoding it whole."""
    if not text:
        return []
    a = a_tok.encode(" " + text, add_special_tokens=False).ids
    b = b_tok.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tok.id_to_piece(i)]]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = ends([len(a_tok.id_to_token(i)) for i in a]), ends(map(len, b_bytes))
    groups, i, j = [], 0, 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        i2, j2 = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
        groups.append((a[i:i2], b[j:j2]))
        i, j = i2, j2
    return groups


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))


def test_alignment_equals_plain_counting(spark, odd_documents, tokenizers, tmp_path):
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(HARD + [prose(80, i) for i in range(150)])], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(extra)
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected, held = [], Counter()
    rows = documents.collect()
    for r in rows:
        groups = plain_alignment(r.text, *tokenizers)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        held.update(links.keys())
        expected.append((r.doc_id, groups, links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    lines = []
    for doc_id, groups, links in expected:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        lines.append(
            (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
             sum(n for (a, b), n in links.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in links.items()),
             hashlib.sha256(text.encode()).hexdigest() if text else "")
        )
    found = [tuple(r) for r in token_alignment_job(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(lines, key=repr)


def test_pair_counts_and_empty_table(spark, tokenizers):
    definition = read_tokenizers(os.environ["TOKENIZER_DIR"])
    documents = spark.createDataFrame([(1, "stone stone bridge"), (2, "stone"), (3, None)], "doc_id long, text string")
    rows = alignment_rows(documents.coalesce(1), *definition)
    assert {(r.n_docs, r.n_links) for r in pair_counts(rows).collect()} == {(2, 3), (1, 1)}
    assert alignment_rows(documents.where("doc_id > 9"), *definition).count() == 0
