"""Quality rules: how far a text's characters and common words diverge from its language.

A language's reference is taken over the whole corpus: the shares of seven classes of characters, and
the shares of the words that are known to be its most common. It is the average over the distinct texts
that pass the simple rules, so neither a much copied nor a very long text can become the reference. A
text is rejected when the Jensen-Shannon distance between its own shares and the reference is too large. Texts under 50 words, whose shares are
mostly chance, are judged by simple counts alone. Each text is measured once, on its own row and by built-in
Spark functions; references and distances then come from the table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import let, shared_side, split_words
from odflow.session import RoundTables
from odflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MAX_CHARACTER_DISTANCE = 0.32
# Word shares settle at about 200 words. The limit of shorter texts is higher, by this much for each missing word.
MAX_WORD_DISTANCE = 0.26
SETTLED_WORDS = 200
DISTANCE_PER_MISSING_WORD = 0.0002

SYMBOLS = "[#*$%&|<>]+"
# Most common words by language code.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf",
    "en": "the of and to in a is that it was for on",
    "es": "de la que el en y a los se del las un",
    "fr": "de la le et les des en un du une que est",
    "it": "di e il la che in a per un è del non",
    "nl": "de van het een en in is dat op te zijn met",
    "pt": "de a o que e do da em um para é com",
}


def _without(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` the runs of ``pattern`` have."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def character_counts(text: Column, n_spaces: Column) -> Column:
    """Characters that are symbols, a-z, A-Z, digits, white space, punctuation and anything else."""
    # What remains after small letters and white space is short, so the other patterns cost little.
    rest = F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")

    def counts(rest: Column) -> Column:
        known = [_without(rest, p) for p in (SYMBOLS, "[A-Z]+", "[0-9]+", r"""[.,;:!?'"()\[\]-]+""")]
        symbols, capitals, digits, marks = known
        other = F.length(rest) - symbols - capitals - digits - marks
        return F.array(symbols, F.length(text) - n_spaces - F.length(rest), capitals, digits, n_spaces, marks, other)

    return let(rest, counts)


def common_word_counts(lang: Column, words: Column) -> Column:
    """How often each common word of the language occurs, then all other words; null for other languages."""
    counts = None
    for code, listed in COMMON_WORDS.items():
        each = [F.size(words) - F.size(F.array_remove(words, w)) for w in listed.split()]
        counts = (F if counts is None else counts).when(lang == code, F.array(*each))
    return F.transform(F.array(counts), lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0), lambda a, n: a + n))))[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Windows are compared by a 64-bit hash. Sorting the hashes with their positions puts equal
    windows side by side.
    """

    def count(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (x.h == F.get(ordered, i - 1).h) | (x.h == F.get(ordered, i + 1).h))
        covered = lambda at: F.array_union(F.array_union(at, F.transform(at, lambda i: i + 1)), F.transform(at, lambda i: i + 2))
        return F.size(let(F.transform(again, lambda x: x.i), covered))

    def windows(words: Column) -> Column:
        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
        )

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, count)).otherwise(0)

    return let(let(words, windows), repeated)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between the shares in two arrays of counts; null if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, n: a + n)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def of(n: Column, m: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda c, r: part(c / n, r / m) + part(r / m, c / n))
        return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2)))

    return let(total(counts), lambda n: let(total(reference), lambda m: of(n, m)))


def _share_sums(counts: Column, size: int) -> Column:
    """Aggregate: each row's shares in its array of counts, added up; null if no row has any.

    Shares are whole billionths, whose sum does not depend on the order of the rows.
    """
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)
    share = lambda i: F.round(F.get(counts, F.lit(i)) * 1e9 / total).cast("long")
    return F.when(F.count(counts) > 0, F.array(*[F.sum(F.when(total > 0, share(i))) for i in range(size)]))


def text_measures(documents: DataFrame) -> DataFrame:
    """One row of counts per row of ``documents (doc_id, text, lang)``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            character_counts(text, F.length(text) - word_chars).alias("characters"),
            common_word_counts(F.col("lang"), words).alias("common"),
        )

    measures = let(split_words(F.col("text")), measured).alias("m")
    return documents.select("doc_id", "lang", F.xxhash64(text).alias("digest"), measures).select("doc_id", "lang", "digest", "m.*")


def quality_measures(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``documents (doc_id, text, lang)``.

    ``base_failed`` marks fewer than ``MIN_WORDS`` words, or more than half of the words in repeated
    three-word windows. ``kept`` is false for those and for texts too far from their language. Texts
    without a language are not compared, and word shares only for the languages of ``COMMON_WORDS``.
    Repeated rows stay repeated, and other columns are ignored.
    """
    tables = RoundTables(documents.sparkSession, "quality")
    measures = tables.keep(text_measures(documents))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    n_common = 1 + max(len(w.split()) for w in COMMON_WORDS.values())
    texts = measures.where(F.col("lang").isNotNull() & ~base_failed).select("lang", "digest", "characters", "common").distinct()
    references = tables.keep(
        texts.groupBy("lang").agg(_share_sums(F.col("characters"), 7).alias("all_characters"), _share_sums(F.col("common"), n_common).alias("all_common"))
    )
    max_word_distance = MAX_WORD_DISTANCE + DISTANCE_PER_MISSING_WORD * F.greatest(F.lit(0), SETTLED_WORDS - F.col("n_words"))
    too_far = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    return (
        measures.join(shared_side(references, 512), "lang", "left")
        .withColumn("character_distance", F.when(F.col("n_words") >= MIN_WORDS, distance(F.col("characters"), F.col("all_characters"))))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS, distance(F.col("common"), F.col("all_common"))))
        .withColumn("base_failed", base_failed)
        .select(
            "doc_id", "n_words", "word_chars", F.get("characters", F.lit(0)).cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
            "character_distance", "word_distance", "base_failed", (~F.col("base_failed") & ~too_far).alias("kept"),
        )
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with their own columns.

    Rows that share a doc_id pass together or not at all; a row without one stays.
    """
    failed = quality_measures(documents).where("not kept").select(F.col("doc_id").alias("failed_id")).distinct()
    failed = RoundTables(documents.sparkSession, "failed").keep(failed)
    return documents.join(shared_side(failed, 16), documents["doc_id"] == failed["failed_id"], "left_anti")


def quality_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_measures(read_table(spark, folder, "documents"))
