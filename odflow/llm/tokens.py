"""Token counts of whole texts under a byte-level BPE tokenizer, without merging common words.

A tokenizer first splits text into pre-tokens, then merges each on its own. Which vocabulary entries
come out as a single token is proven once, by encoding every entry alone. Pre-tokens among those
count one without any merging; only the others go through the tokenizer, each distinct one once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odflow.llm.common import text_pieces
from odflow.sources.tables import read_table

MAX_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"

# The published pattern of byte-level BPE: contractions, letters, digits, marks, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Counts of merged pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 1 << 20


class TokenCounter:
    """Counts tokens as the tokenizer's own ``encode`` does, without begin or end tokens."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        split = settings["pre_tokenizer"]
        if settings["model"]["type"] != "BPE" or settings.get("normalizer") or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or added blank")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pre_tokens = regex.compile(PRE_TOKEN)
        added = [t["content"] for t in settings.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.whole = self._prove(set(added))
        self.counts = dict.fromkeys(self.whole, 1)

    def _prove(self, added: set[str]) -> list[str]:
        """Texts of the vocabulary entries that encode alone as exactly one token."""
        texts = [self.tokenizer.decode([i]) for i in range(self.tokenizer.get_vocab_size())]
        texts = [t for t in texts if t and t not in added]
        encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [t for t, e in zip(texts, encoded) if len(e) == 1 and self.pre_tokens.fullmatch(t)]

    def count(self, text: str | None) -> int:
        """Tokens of one text; a special token written in the text counts as one."""
        total = 0
        for part in self._between_special(text or ""):
            total += part if isinstance(part, int) else sum(map(self._plain, text_pieces(part)))
        return total

    def _between_special(self, text: str):
        if self.special is None:
            yield text
            return
        at = 0
        for m in self.special.finditer(text):
            yield text[at : m.start()]
            yield 1
            at = m.end()
        yield text[at:]

    def _plain(self, text: str) -> int:
        found = self.pre_tokens.findall(text)
        unknown = [t for t in set(found) if t not in self.counts]
        if unknown:
            if len(self.counts) + len(unknown) > REMEMBERED:
                self.counts = dict.fromkeys(self.whole, 1)
                unknown = [t for t in set(found) if t not in self.counts]
            encoded = self.tokenizer.encode_batch(unknown, add_special_tokens=False)
            self.counts.update(zip(unknown, map(len, encoded)))
        return sum(map(self.counts.__getitem__, found))


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """One counter per worker process and tokenizer."""
    return TokenCounter(definition)


def token_counts(documents: DataFrame, definition: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``documents (doc_id, text)``.

    ``definition`` is the JSON text of a tokenizer; it has the size of its vocabulary and travels with the
    tasks. A null text counts as empty. Repeated rows stay repeated, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(shared.value)
        return pd.Series(np.fromiter(map(counter.count, texts), np.int64, len(texts)))

    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return token_counts(read_table(spark, folder, "documents"), file.read())
