"""Small documents that the tests invent, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone bridge walks slowly under green light while birds sing near old mills é ß naïve".split()


def prose(n: int, seed: int) -> str:
    """Made-up text of ``n`` words from a small and a large vocabulary."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 0.5 else f"w{rng.randrange(5000)}" for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "one", "Two words", "a b c", "a b c d", "x" * 5000, "\n\n\n", "tab\tand\x0bfeed\x0c", "A\u00a0B  c\u2003d e", "<|endoftext|> it's <|endoftext|>'s", "emoji 🙂 🙂 🙂"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with null ids, repeated rows, empty, blank and long texts, and columns with clashing names."""
    texts = ODD_TEXTS + [prose(n, n) for n in (49, 50, 120, 400)] + [prose(30_000, 1)]
    rows = [(i, t, ["en", "de", None][i % 3], f"src{i % 2}", 1, "x") for i, t in enumerate(texts)]
    rows += [(None, prose(60, 5), "en", None, 2, "y"), (None, None, None, None, None, None), rows[5], rows[14]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, digest string")
