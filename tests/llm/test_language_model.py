"""Language model scores against the same model computed text by text, and its probabilities against their sum."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from odflow.llm import language_model as LM
from tests.llm.conftest import prose


def plain_model(texts, order):
    """Probability function of a model of ``texts`` (lists of words), by direct recursion."""
    grams = [Counter() for _ in range(order + 1)]
    for words in texts:
        padded = ["<b>", *words, "<e>"]
        for i in range(1, len(padded)):
            for k in range(1, order + 1):
                grams[k][tuple(padded[max(0, i - k + 1) : i + 1]) if i - k + 1 >= 0 else ("short", k, *padded[: i + 1])] += 1
    strip = lambda g: g[2:] if g[0] == "short" else g
    kept = {}
    for k in range(1, order + 1):
        of = Counter(grams[k].values())
        kept[k] = LM.Discounts([len(grams[k]), grams[k].total(), *[of[r] for r in range(1, LM.DISCOUNTED + 2)]])
    discounted = lambda k, n: n if n > LM.DISCOUNTED else kept[k].kept[n - 1]
    followers = [defaultdict(dict) for _ in range(order + 1)]
    for k in range(1, order + 1):
        for g, n in grams[k].items():
            followers[k][strip(g)[:-1]][g[-1]] = n

    def prob(word, history, k):
        history = history[-(k - 1) :] if k > 1 else ()
        seen = followers[k].get(history)
        if not seen:
            return prob(word, history, k - 1)
        count, mass = sum(seen.values()), sum(discounted(k, n) for n in seen.values())
        room = count if count - mass > 1e-9 * count else count + 1
        if word in seen:
            return discounted(k, seen[word]) / room
        if k == 1:
            return (room - mass) / room
        return (room - mass) / room * prob(word, history, k - 1) / (1 - sum(prob(w, history, k - 1) for w in seen))

    return prob, grams[1]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_direct_recursion(spark, monkeypatch, order):
    rows = [(i, prose(n, n).replace("w", "W"), i % 4 != 1) for i, n in enumerate([1, 5, 30, 200, 60, 90, 14, 300, 250])]
    rows += [(20, None, True), (20, "", False), (21, "the the the \x1c the", True), (None, "unseen word the", False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, trains boolean").repartition(4)
    split = lambda text: [w.decode() for w in (text or "").encode().lower().split()]
    prob, known = plain_model([split(t) for _, t, trains in rows if trains], order)
    want = []
    for doc_id, text, trains in rows:
        words = split(text) + ["<e>"]
        score = sum(math.log10(prob(w, ("<b>", *words[:i]), order)) for i, w in enumerate(words))
        base = sum(math.log10((known[(w,)] + 1) / (known.total() + len(known) + 1)) for w in words)
        want.append((repr(doc_id), not trains, len(words), sum((w,) in known for w in words), known.total(), round(base, 6), round(score, 6)))
    found = [(repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in LM.language_model_scores(documents, order).collect()]
    assert sorted(found) == sorted(want)
    for history in (("<b>",), ("<b>", "the"), ("river", "stone")):
        assert sum(prob(w, history, order) for (w,) in known) + prob("never seen", history, order) == pytest.approx(1)


def test_empty_table_and_held_out_texts(spark, odd_documents):
    documents = odd_documents.withColumn("trains", F.lit(True))
    assert LM.language_model_scores(documents.where("doc_id = -1")).count() == 0
    assert LM.language_model_scores(documents).count() == documents.count()
    # Made-up text in which a word says much about the next: unseen text of the kind must fit the model better.
    chain = [" ".join(f"w{(7 * i + j * j) % 50} x{(7 * i + j * j) % 50}" for j in range(200)) for i in range(60)]
    texts = spark.createDataFrame([(i, t, i > 5) for i, t in enumerate(chain)], "doc_id long, text string, trains boolean")
    held_out = LM.language_model_scores(texts).where("held_out").agg((F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")).first()[0]
    assert held_out > 0.5
