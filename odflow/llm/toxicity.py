"""Toxicity: severity grades by cumulative-link ordinal regression on words and word beginnings.

The model has one weight per feature and one threshold between each two neighbouring grades, all
sharing the weights: ``P(grade >= k) = sigmoid(weights . features - threshold[k])``. The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.common import text_pieces
from odflow.session import RoundTables
from odflow.sources.tables import read_table

# The model is fitted on at most this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
MAX_FEATURES = 4096
# A feature needs this many labelled documents, and this many standard deviations above chance among
# those with a grade above zero.
MIN_DOCUMENTS = 5
MIN_DEVIATIONS = 6.0
BEGINNING = 4
GRADES = 3
# Fitting ends when the likelihood is this flat in every direction, at the latest after so many steps.
MAX_SLOPE = 1e-4
MAX_STEPS = 2000
# Toxic documents with more distinct marked words than this are graded severe.
MILD_WORDS = 3

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text and, marked by ``*``, their first letters.

    Beginnings catch forms of an abusive word that no labelled document has.
    """
    words: set[str] = set()
    for piece in text_pieces(text):
        words.update(_WORD.findall(piece.lower()))
    return words | {w[:BEGINNING] + "*" for w in words if len(w) >= BEGINNING}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and one rising threshold for each grade above zero."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def reach(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the probability of reaching each grade above zero."""
        get = self.weights.get
        scores = np.array([sum(get(f, 0.0) for f in features(t)) for t in texts], float)
        return 1 / (1 + np.exp(np.array(self.thresholds)[None, :] - scores[:, None]))


def fit_severity(rows: list[list[int]], grades: np.ndarray, names: list[str], n_grades: int = GRADES, decay: float = 1e-3) -> SeverityModel:
    """Fit shared weights and thresholds; ``rows`` holds the feature numbers of each document.

    Maximises the likelihood of the grades, where a grade's probability is that of reaching it less that of
    reaching the next one. Gaps between thresholds are kept positive, so a higher grade is never more
    likely reached. Fitting ends once no slope is above ``MAX_SLOPE``.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    of = np.array([f for r in rows for f in r], np.int64)
    every = np.arange(len(rows))
    w, first, gaps = np.zeros(len(names)), 1.0, np.zeros(n_grades - 2)
    rising = lambda: first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
    moments = np.zeros((2, len(w) + 1 + len(gaps)))
    for step in range(1, MAX_STEPS + 1):
        scores = np.bincount(at, w[of], len(rows)) if len(of) else np.zeros(len(rows))
        # Probability of reaching each grade, from the certain lowest to one above the highest.
        reach = np.zeros((len(rows), n_grades + 1))
        reach[:, 0] = 1
        reach[:, 1:-1] = 1 / (1 + np.exp(np.clip(rising()[None, :] - scores[:, None], -30, 30)))
        own, above = reach[every, grades], reach[every, grades + 1]
        likely = np.maximum(own - above, 1e-12)
        by_score = own + above - 1
        by_reach = np.zeros_like(reach)
        by_reach[every, grades] = own * (1 - own) / likely
        by_reach[every, grades + 1] = -above * (1 - above) / likely
        by_weight = np.bincount(of, by_score[at], len(w)) / len(rows) + decay * w / max(1, len(w)) if len(of) else np.zeros(len(w))
        by_threshold = by_reach[:, 1:-1].sum(0) / len(rows)
        by_gap = np.array([by_threshold[k + 1 :].sum() * np.exp(g) for k, g in enumerate(gaps)])
        slope = np.concatenate((by_weight, [by_threshold.sum()], by_gap))
        if np.abs(slope).max() < MAX_SLOPE:
            break
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * np.array([slope, slope**2])
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, first, gaps = w - move[: len(w)], first - move[len(w)], gaps - move[len(w) + 1 :]
    return SeverityModel({n: float(x) for n, x in zip(names, w) if x}, tuple(float(t) for t in rising()))


def train_severity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit the model on ``documents (doc_id, text)`` and yes-or-no ``labels (doc_id, toxic)``.

    Features are those found mostly in toxic documents. A toxic document has grade 1, or grade 2 if it
    has more than ``MILD_WORDS`` of them. Rows without a label, id or text are left out. Without
    toxic labels the model has no weights and finds every text clean.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    tables = RoundTables(documents.sparkSession, "labelled")
    chosen = tables.keep(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    found = F.pandas_udf(lambda texts: pd.Series([sorted(features(t)) for t in texts]), "array<string>")
    labelled = tables.keep(
        documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("toxic", F.xxhash64("text").alias("digest"), found("text").alias("features"))
    )
    # Copies count once, as the words of a copied toxic text would all look toxic.
    distinct = labelled.groupBy("digest").agg(F.max("toxic").alias("toxic"), F.first("features").alias("features"))
    n, n_toxic = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return SeverityModel({}, tuple(float(k) for k in range(5, 5 + GRADES - 1)))
    base = n_toxic / n
    excess = (F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    marked = (
        distinct.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("n") >= MIN_DOCUMENTS) & (excess >= MIN_DEVIATIONS) & (2 * F.col("toxic") > F.col("n")))
        .orderBy(F.desc(excess), "feature").limit(MAX_FEATURES)
    )
    names = [r.feature for r in marked.select("feature").collect()]
    number = {f: i for i, f in enumerate(names)}
    listed = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    # At most MAX_LABELLED rows of at most MAX_FEATURES numbers, mostly none.
    vectors = distinct.select("toxic", F.array_intersect("features", listed).alias("features")).collect()
    rows = [[number[f] for f in r.features] for r in vectors]
    words = np.array([sum(not f.endswith("*") for f in r.features) for r in vectors])
    toxic = np.array([r.toxic for r in vectors])
    return fit_severity(rows, toxic * (1 + (words > MILD_WORDS)), names)


def scored(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Every row of ``documents (text)`` as the struct ``row``, with severity, grade and toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def reach(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.reach(list(texts))))

    reached = documents.select(F.struct("*").alias("row"), reach("text").alias("reach"))
    return reached.select(
        "row",
        F.aggregate("reach", F.lit(0.0), lambda a, p: a + p).alias("severity"),
        F.size(F.filter("reach", lambda p: p >= 0.5)).alias("grade"),
    ).withColumn("toxic", F.col("grade") > 0)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, severity, grade, toxic)`` of every document, by a model fitted on ``labels``.

    ``severity`` is the expected grade, ``grade`` the highest grade that is at least as likely reached
    as not, and ``toxic`` marks grades above zero. Null and empty texts have no features and are clean.
    """
    return scored(documents, train_severity(documents, labels)).select("row.doc_id", "severity", "grade", "toxic")


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not toxic, with their own columns."""
    return scored(documents, train_severity(documents, labels)).where("not toxic").select("row.*")


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
