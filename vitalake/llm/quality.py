"""Quality selection by ordinal regression.

A document's grade is the number of points it earns: one for good quality,
one for being free of toxicity.  One set of weights over hashed text features
places a document on a scale, and ordered thresholds cut the scale into
grades (a cumulative-link model).  That gives an expected grade and the
probability of reaching each grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from operator import eq
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000  # labelled documents that the model is fitted on, at most
LEAST_DOCS = 8  # sampled documents that a feature must occur in
LEAST_SIGNAL = 5.0  # standard errors by which the mean grade of its documents must be lower
TOP_GRADE = 2
LEAST_TOP_CHANCE = 0.8  # probability of the top grade that a document needs to stay
STEM = 4  # characters of a word's beginning
MARKS = punctuation + "«»„“”‘’–—…¡¿"


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text.

    These are its words, the words' beginnings, the runs of marks around
    words, and, in powers of two, how often a word follows itself and how
    often words recur.
    """
    tokens = (text or "").lower().split()
    distinct = set(tokens)
    found = set()
    for token in distinct:
        word = token.strip(MARKS)
        if word:
            found.add(crc32(word.encode()))
            found.add(crc32(word[:STEM].encode(), 1))
        if len(token) - len(word) > 1 or not word:
            found.add(crc32(token.replace(word, " ", 1).encode()))
    if tokens:
        repeats = sum(map(eq, tokens, islice(tokens, 1, None)))
        found.add(crc32(b"repeats %d" % repeats.bit_length(), 2))
        found.add(crc32(b"recurrence %d" % (len(tokens) // len(distinct)).bit_length(), 2))
    return np.fromiter(found, "uint32", len(found))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); the score sums the weights of a text's features."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def score(self, found: np.ndarray) -> float:
        return sum(map(self.weights.get, found.tolist(), repeat(0.0)))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... for each score."""
        return tail_probabilities(scores, self.thresholds)


def telling_features(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Mask of the features whose documents have clearly lower grades than the others.

    Only signs of a defect count.  A clean document thus needs no evidence in
    its favour, however short it is.
    """
    docs = np.bincount(feature)
    below = np.bincount(feature, grades.mean() - grades[owner]) / np.maximum(docs, 1)
    return (docs >= LEAST_DOCS) & (below * np.sqrt(docs) >= LEAST_SIGNAL * grades.std()) & (below > 0)


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 500, penalty: float = 1e-6) -> OrdinalModel:
    """Maximum likelihood over all given rows, by gradient steps (Adam)."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    names, feature = np.unique(np.concatenate(rows), return_inverse=True)
    if len(names):
        telling = telling_features(owner, feature, grades)
        owner, feature = owner[telling[feature]], (np.cumsum(telling) - 1)[feature[telling[feature]]]
        names = names[telling]
    n, at = len(names), np.arange(len(rows))
    # One column for each threshold: is the grade just above it, or just below?
    beside = (grades[:, None] == np.arange(1, TOP_GRADE + 1)) * 1.0 - (grades[:, None] == np.arange(TOP_GRADE))
    # Weights, then the first threshold and the logarithm of the gap to the next.
    x = np.zeros(n + TOP_GRADE)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.r_[x[n], np.exp(x[n + 1 :])]
        scores = np.bincount(owner, x[feature], len(rows))
        tails = tail_probabilities(scores, np.cumsum(gaps))
        cut = np.c_[np.ones(len(rows)), tails, np.zeros(len(rows))]
        slope = cut * (1 - cut)
        chance = np.maximum(cut[at, grades] - cut[at, grades + 1], 1e-9)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = (slope[:, 1:-1] / chance[:, None] * beside).mean(axis=0)
        gradient = np.r_[
            -np.bincount(feature, by_score[owner], n)[:n] / len(rows) + penalty * x[:n],
            by_threshold[::-1].cumsum()[::-1] * np.r_[1.0, gaps[1:]],  # a gap moves all later thresholds
        ]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(dict(zip(names.tolist(), x[:n].tolist())), np.cumsum(np.r_[x[n], np.exp(x[n + 1 :])]))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit the model on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a null are
    not used.  Returns None if no label belongs to a document with text.
    """
    graded = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def featurize(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [features(t).tobytes() for t in batch["text"]]})

    sample = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(graded), "doc_id")
        .select("grade", "text")
        .mapInPandas(featurize, "grade int, features binary")
        .toPandas()
    )
    if sample.empty:
        return None
    return fit([np.frombuffer(f, "uint32") for f in sample["features"]], sample["grade"].to_numpy())


def _tails(model: OrdinalModel | None, texts: pd.Series) -> np.ndarray:
    if model is None:
        return np.full((len(texts), TOP_GRADE), np.nan)
    return model.tails(np.array([model.score(features(t)) for t in texts], "float64"))


def grade_documents(docs: DataFrame, model: OrdinalModel | None, least: float = LEAST_TOP_CHANCE) -> DataFrame:
    """Grade every whole text: doc_id, expected_grade (0 to 2), p_top_grade, keep.

    ``keep`` says that the top grade (good and not toxic) has a probability
    of at least ``least``.  A null or empty text has no features and is graded
    by the thresholds alone.  Without a model all grades are null and every
    document is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = _tails(shared.value, batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1), "p_top_grade": tails[:, -1]})

    graded = docs.select("doc_id", "text").mapInPandas(score, "doc_id long, expected_grade double, p_top_grade double")
    return graded.withColumn("keep", F.coalesce(F.col("p_top_grade") >= least, F.lit(True)))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_TOP_CHANCE) -> DataFrame:
    """Drop the documents that are probably of low quality or toxic.

    Each row is judged by its own text, whatever its doc_id.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(~(_tails(model.value, texts)[:, -1] < least))

    return docs.where(good("text"))
