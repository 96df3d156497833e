"""Quality rules, toxicity, decontamination and URL filters against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from odflow.llm.decontamination import clean_documents, contained_items
from odflow.llm.quality import good_documents, quality_measures
from odflow.llm.toxicity import civil_documents, fit_severity, toxicity_scores
from odflow.llm.url_filter import RULES, url_verdicts
from tests.llm.conftest import prose

RULE_SCHEMA = "verdict string, host string, path string"


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, odd_documents):
    more = spark.createDataFrame(
        [(100, "a b c x a b c y a b c a b c", "en"), (101, "same\nsame\n \nother\nsame", "en"), (102, "one two three " * 40, "en"), (103, "#a *b* | <c>&", "fr")],
        "doc_id long, text string, lang string",
    )
    documents = odd_documents.unionByName(more, allowMissingColumns=True)
    got = quality_measures(documents).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    want = []
    for row in documents.collect():
        m = _measures(row.text)
        want.append((*m, m[0] < 50 or 100 * m[4] > 50 * m[0]))
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got)
    assert good_documents(documents).columns == documents.columns


def test_quality_rejects_text_unlike_its_language(spark):
    plain = [(i, prose(300, i), "en") for i in range(30)]
    shouting = [(100, prose(300, 7).upper().replace(" ", "!! "), "en"), (101, " ".join(w + "$%&" for w in prose(300, 8).split()), "en")]
    documents = spark.createDataFrame(plain + shouting, "doc_id long, text string, lang string")
    assert {r.doc_id for r in good_documents(documents).collect()} == set(range(30))
    assert good_documents(documents.limit(0)).count() == 0


def test_much_copied_junk_does_not_become_the_reference(spark):
    # Made-up junk without common words fills a third of the rows, and one long text of it most of the words.
    junk = lambda n, seed: " ".join(f"#{w}%{w}" for w in prose(2 * n, seed).split() if w.startswith("w"))[: 6 * n]
    clean = [(i, prose(300, i), "en") for i in range(60)]
    copies = [(100 + i, junk(400, 1), "en") for i in range(30)] + [(200, junk(60_000, 2), "en")]
    documents = spark.createDataFrame(clean + copies, "doc_id long, text string, lang string")
    assert {r.doc_id for r in good_documents(documents).collect()} == set(range(60))


def test_short_texts_without_common_words_are_rejected(spark):
    common = "the of and to in a is that it was".split()

    def text(n, seed):
        return " ".join(common[(seed + i // 4) % 10] if i % 4 == 0 else w for i, w in enumerate(prose(n, seed).replace("the", "hill").replace("of", "on").split()))

    # Made-up junk: the same letters as the clean texts, but no common word.
    junk = lambda n, seed: " ".join(f"{w}x" for w in text(n, seed).split())
    clean = [(i, text(50 + 5 * i, i), "en") for i in range(60)]
    poor = [(100 + n, junk(n, n), "en") for n in (50, 70, 99, 100, 150, 199, 200)]
    documents = spark.createDataFrame(clean + poor, "doc_id long, text string, lang string")
    assert {r.doc_id for r in good_documents(documents).collect()} == set(range(60))


def test_toxicity_on_held_out_documents(spark, odd_documents):
    # Invented insults; document 1000 has a form that no labelled document has.
    def text(i):
        return prose(80, i) + (f" grumbel{'fabcd'[i % 5]}" + " snarkop" * (i % 8 == 0) if i % 4 == 0 else "")

    rows = [(i, text(i), i % 4 == 0) for i in range(400)] + [(1000, prose(80, 1000) + " grumbelzzz", True), (1001, prose(3000, 1001), False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, severity boolean")
    labels = documents.where("doc_id < 300").selectExpr("doc_id", "cast(severity as int) toxic")
    got = {r.doc_id: r for r in toxicity_scores(documents, labels).collect()}
    assert all(got[i].toxic == toxic for i, _, toxic in rows)
    assert {r.doc_id for r in civil_documents(documents, labels).collect()} == {i for i, _, toxic in rows if not toxic}
    clean = toxicity_scores(odd_documents, labels)
    assert clean.count() == odd_documents.count() and clean.where("toxic or severity is null").count() == 0
    assert toxicity_scores(documents.limit(0), labels).count() == 0


def test_contained_items(spark, odd_documents):
    items = [(1, prose(20, 501)), (2, prose(40, 502)), (3, "too short item"), (4, None), (5, prose(40, 502))]
    words = prose(40, 502).split()
    broken = " ".join(words[:12] + ["changed"] + words[12:])  # 5 of 36 shingles are lost
    torn = " ".join(w for i in range(0, 40, 8) for w in [*words[i : i + 8], "torn"])
    texts = {
        200: prose(20_000, 600) + " " + items[0][1].upper().replace(" ", ",  ") + " " + prose(9000, 601),
        201: broken, 202: torn, 203: prose(500, 603), 204: items[0][1] + ". " + items[1][1],
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = odd_documents.unionByName(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), allowMissingColumns=True)
    found = contained_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 1), (201, 2), (201, 5), (204, 1), (204, 2), (204, 5)}
    assert len(found) == 6
    clean = clean_documents(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == documents.count() - 3
    assert contained_items(documents, benchmark.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = [
        None, "", "no host", "http://a.example.net/en/x?q=/de/", "http://EXAMPLE.net/en/", "http://example.net/en", "https://net", "https://net/", "http://badexample.com/de/1",
        "http://x.example.com/de/1#f", "http://example.com/fr/", "ftp://a.org/fr/2", "http://org?/fr/", "http://a.b.c.d.net/x", "http://a\nb.net/x", "x://y://z.net/", "http://example.net:80/en/",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[3:4])] + [(None, urls[3], "x")], "page_id long, url string, rule string")

    def expect(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.translate({c: c + 32 for c in range(65, 91)})
        fit = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, max(fit)[1] if fit else None, max(fit)[2] if fit else "allow"

    got = url_verdicts(pages, spark.createDataFrame(list(RULES), RULE_SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(str(type(got[0])(page_id=r.page_id, host=e[0], path=e[1], rule=e[2], verdict=e[3])) for r in pages.collect() for e in [expect(r.url)])
    assert url_verdicts(pages.limit(0), spark.createDataFrame(list(RULES), RULE_SCHEMA)).count() == 0


def test_thresholds_and_weights_are_recovered():
    rng = np.random.default_rng(4)
    weights, thresholds = np.array([2.0, 1.0, -1.5]), np.array([0.5, 2.0])
    rows = [[f for f in range(3) if rng.random() < 0.5] for _ in range(20_000)]
    drawn = np.array([weights[r].sum() for r in rows]) + rng.logistic(size=len(rows))
    model = fit_severity(rows, (drawn[:, None] > thresholds).sum(1), ["a", "b", "c"])
    assert np.allclose([model.weights[f] for f in "abc"], weights, atol=0.15)
    assert np.allclose(model.thresholds, thresholds, atol=0.15)


def test_contained_items_equal_every_pair_compared(spark):
    rng = random.Random(6)
    items = [(i, prose(rng.randrange(3, 60), 100 + i)) for i in range(40)]
    documents = []
    for d in range(30):
        parts = [prose(200, 500 + d)]
        for _, text in rng.sample(items, d % 7 * 4):
            words = text.split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "changed"
            parts.append(" ".join(words))
        documents.append((d, "\n".join(parts)))

    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    of_items = {i: shingles(t) for i, t in items}
    want = {(d, i, len(s), len(s & held)) for d, t in documents for held in [shingles(t)] for i, s in of_items.items() if s and len(s & held) >= 0.8 * len(s)}
    found = contained_items(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) > 50
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in found.collect()} == want
