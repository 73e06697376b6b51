"""Toxic spans by a linear-chain conditional random field.

Words are tagged as toxic or not.  The training labels are of whole documents,
so the tags to learn from are made first: in a toxic document, the words are
tagged whose beginnings stand in toxic documents far more often than in
others, and that are needed to tell why a document is toxic.  The field then learns how much each beginning says, and how tags
follow each other.  Forward and backward passes give every word's probability
of being toxic.  A document scores as high as its most toxic word, and words
over one half are reported with their places.

Most words say nothing.  A run of such words is one power of a two-by-two
matrix, so a long text takes little more than its telling words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import stored

SAMPLE_ROWS = 10_000  # labelled documents of each kind that the model is fitted on, at most
BEGINNINGS = (4, 5, 6)  # characters of a word's beginnings that are looked at
LEAST_SIGNAL = 5.0  # standard errors by which a telling beginning must lean to toxic documents
LEAST_RATIO = 20  # times as often as in others that it must stand in toxic documents
CANDIDATES = 20_000  # beginnings that are looked at as telling, at most
LEAST_NEW = 3  # toxic documents that only this beginning, of the more telling ones, accounts for
AROUND = 2  # words on either side that are learned with a telling one
OFFENDING = 0.5  # probability from which a word is reported

_WORD = re.compile(r"[^\W\d_]+")


def beginnings(word: str) -> set[str]:
    """The word's first characters, also of a word that is shorter."""
    return {word[:n] for n in BEGINNINGS}


def forward_backward(energies: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of many sequences of equal length.

    ``energies`` has a row for each sequence: what speaks for the tag 1 at
    each place.  ``follows[a, b]`` speaks for tag b after tag a; what comes
    before a sequence has tag 0.  Returns the probability of tag 1 at each
    place, and of each pair of tags on the way there.
    """
    n, length = energies.shape
    step = np.exp(follows)
    own = np.stack([np.ones_like(energies), np.exp(np.clip(energies, -40, 40))], axis=2)
    ahead, behind = np.empty((length + 1, n, 2)), np.ones((length + 1, n, 2))
    ahead[0] = [1.0, 0.0]
    for i in range(length):
        ahead[i + 1] = ahead[i] @ step * own[:, i]
        ahead[i + 1] /= ahead[i + 1].sum(axis=1, keepdims=True)
    for i in range(length, 0, -1):
        behind[i - 1] = (behind[i] * own[:, i - 1]) @ step.T
        behind[i - 1] /= behind[i - 1].sum(axis=1, keepdims=True)
    pairs = ahead[:-1, :, :, None] * step * (own.transpose(1, 0, 2) * behind[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return pairs[..., 1].sum(axis=2).T, pairs


@dataclass(frozen=True)
class Field:
    """Weights of telling beginnings, of all other words, and of one tag after another."""

    weights: dict[str, float] = field(default_factory=dict)
    other: float = -20.0
    follows: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def __post_init__(self):
        # What a word can begin with if anything in it is telling.
        object.__setattr__(self, "first", {w[: BEGINNINGS[0]] for w in self.weights})
        object.__setattr__(self, "power", lru_cache(4096)(self._power))

    def __reduce__(self):
        return Field, (self.weights, self.other, self.follows)

    def _power(self, words: int) -> np.ndarray:
        """Transitions over a run of words that say nothing, up to a factor."""
        square, power = np.exp(self.follows) * np.exp([0.0, self.other]), np.eye(2)
        while words:
            square = square / square.sum()
            if words & 1:
                power = power @ square
                power = power / power.sum()
            square, words = square @ square, words >> 1
        return power

    def probabilities(self, places: list[int], energies: list[float], words: int) -> np.ndarray:
        """Probability of tag 1 for the words at ``places`` of a text; the others say nothing."""
        step, ahead = np.exp(self.follows), np.array([1.0, 0.0])
        own = [np.array([1.0, np.exp(min(40.0, e + self.other))]) for e in energies]
        gaps = np.diff([-1, *places, words]) - 1
        passed = []
        for gap, emit in zip(gaps, own):
            ahead = ahead @ self.power(int(gap)) @ step * emit
            ahead = ahead / ahead.sum()
            passed.append(ahead)
        behind, found = np.ones(2), []
        for gap, emit, ahead in zip(gaps[:0:-1], own[::-1], passed[::-1]):
            behind = self.power(int(gap)) @ behind
            both = ahead * behind
            found.append(both[1] / both.sum())
            behind = step @ (emit * behind)
            behind = behind / behind.sum()
        return np.array(found[::-1])

    def spans(self, text: str | None) -> list[tuple[int, int, float]]:
        """Words with a telling beginning: (start, end, probability of being toxic), in code points."""
        text = text or ""
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals become two characters in lower case
            lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        words = _WORD.findall(lower)
        first, size = self.first, BEGINNINGS[0]
        places = [i for i, word in enumerate(words) if word[:size] in first]
        if not places:
            return []
        energies = [sum(self.weights.get(b, 0.0) for b in beginnings(words[i])) for i in places]
        chances = self.probabilities(places, energies, len(words))
        wanted = dict(zip(places, chances.tolist()))
        found = enumerate(_WORD.finditer(lower))
        return [(m.start(), m.end(), wanted[i]) for i, m in found if i in wanted]


def fit(
    windows: np.ndarray, tags: np.ndarray, times: np.ndarray, names: list[str], steps: int = 300, penalty: float = 1e-5
) -> Field:
    """Maximum likelihood over windows of words, each seen ``times`` times, by gradient steps (Adam).

    ``windows[i, j]`` has the numbers of the telling beginnings of a window's
    j-th word, filled up with ``len(names)``.
    """
    count = len(names)
    x = np.zeros(count + 5)  # beginnings, other words, tag after tag
    first, second = np.zeros_like(x), np.zeros_like(x)
    before = np.c_[np.zeros(len(tags), "int64"), tags[:, :-1]]
    share = times / times.sum()
    seen = np.bincount((2 * before + tags).ravel(), np.repeat(share, tags.shape[1]), 4)
    for step in range(1, steps + 1):
        weights = np.r_[x[:count], 0.0]
        chances, pairs = forward_backward(weights[windows].sum(axis=2) + x[count], x[count + 1 :].reshape(2, 2))
        off = (chances - tags) * share[:, None]
        gradient = np.r_[
            np.bincount(windows.ravel(), np.repeat(off.ravel(), windows.shape[2]), count + 1)[:count],
            off.sum(),
            np.einsum("inab,n->ab", pairs, share).ravel() - seen,
        ] + penalty * x
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    follows = x[count + 1 :].reshape(2, 2)
    return Field(dict(zip(names, x[:count].tolist())), float(x[count]), tuple(map(tuple, follows.tolist())))


def _beginning_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({b for word in set(_WORD.findall(text.lower())) for b in beginnings(word)})
    for toxic, found in counts.items():
        if found:
            yield pd.DataFrame({"beginning": list(found), "toxic": toxic, "docs": list(found.values())})


def needed(candidates: list[str], held: Iterable[list[int]]) -> list[str]:
    """The candidates, the most telling first, that account for toxic documents which no earlier one accounts for.

    ``held`` has the candidates of each toxic document.  Other words of a
    document that is often copied lean to toxic documents too, but explain none.
    """
    holders: dict[int, set[int]] = defaultdict(set)
    for doc, numbers in enumerate(held):
        for number in numbers:
            holders[number].add(doc)
    explained: set[int] = set()
    chosen = []
    for number in sorted(holders):
        if len(holders[number] - explained) >= LEAST_NEW:
            explained |= holders[number]
            chosen.append(candidates[number])
    return chosen


def _held(candidates: list[str]):
    numbers = {name: i for i, name in enumerate(candidates)}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(_WORD.findall(text.lower())) for text in batch["text"]]
            yield pd.DataFrame({"held": [sorted({numbers[b] for w in ws for b in beginnings(w) if b in numbers}) for ws in words]})

    return run


def _windows(names: list[str]):
    """Windows around telling words, and one from the middle of each text, as bytes."""
    numbers = {name: i for i, name in enumerate(names)}
    none = [len(names)] * len(BEGINNINGS)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = _WORD.findall(text.lower())
                told = [[numbers[b] for b in beginnings(w) if b in numbers] for w in words]
                found = [(t + none)[: len(BEGINNINGS)] for t in told]
                middles = [i for i, t in enumerate(told) if t] + [len(words) // 2] * bool(words)
                for i in middles:
                    at = range(i - AROUND, i + AROUND + 1)
                    window = [found[k] if 0 <= k < len(words) else none for k in at]
                    tags = [int(toxic and 0 <= k < len(words) and bool(told[k])) for k in at]
                    rows.append((np.array(window, "int32").tobytes(), bytes(tags)))
            if rows:
                yield pd.DataFrame(rows, columns=["window", "tags"]).groupby(["window", "tags"]).size().rename("times").reset_index()

    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Field:
    """Fit the field on at most ``rows`` toxic and as many other documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are not used.
    Without toxic documents nothing is telling, and every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for kind in (0, 1)]
    texts = docs.where("text is not null").select("doc_id", "text")
    sample = stored(texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Field()
    counts = sample.mapInPandas(_beginning_counts, "beginning string, toxic int, docs long")
    in_toxic, in_other = (F.coalesce(F.sum(F.when(F.col("toxic") == kind, F.col("docs"))), F.lit(0)) for kind in (1, 0))
    share = sizes[1] / (sizes[0] + sizes[1])
    all_docs = F.col("in_toxic") + F.col("in_other")
    signal = (F.col("in_toxic") - all_docs * share) / F.sqrt(all_docs * share * (1 - share))
    telling = (
        counts.groupBy("beginning")
        .agg(in_toxic.alias("in_toxic"), in_other.alias("in_other"))
        .where((signal >= LEAST_SIGNAL) & (F.col("in_toxic") > LEAST_RATIO * F.col("in_other") * sizes[1] / sizes[0]))
        .orderBy(F.desc(signal), "beginning")
        .limit(CANDIDATES)
    )
    candidates = [r["beginning"] for r in telling.collect()]
    held = sample.where("toxic = 1").select("text").distinct().mapInPandas(_held(candidates), "held array<int>")
    names = needed(candidates, (r["held"] for r in held.toLocalIterator()))
    if not names:
        return Field()
    windows = (
        sample.coalesce(16)
        .mapInPandas(_windows(names), "window binary, tags binary, times long")
        .groupBy("window", "tags")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    shape = (len(windows), 2 * AROUND + 1, len(BEGINNINGS))
    found = np.frombuffer(b"".join(windows["window"]), "int32").reshape(shape)
    tags = np.frombuffer(b"".join(windows["tags"]), "uint8").reshape(shape[:2]).astype("int64")
    return fit(found, tags, windows["times"].to_numpy("float64"), names)


def score_documents(docs: DataFrame, model: Field) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), spans.

    ``score`` is the probability of the word that is most probably toxic, and
    ``spans`` has start, end (code points, from 0) and probability of each word
    from ``OFFENDING`` on.  A null or empty text, and one without any telling
    word, scores 0 and has no spans.  Only ``doc_id`` and ``text`` are read;
    rows that repeat a doc_id, or have none, are scored like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.spans(text) for text in batch["text"]]
            scores = [max((s[2] for s in spans), default=0.0) for spans in found]
            toxic = [[{"start": a, "end": b, "probability": p} for a, b, p in spans if p >= OFFENDING] for spans in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "spans": toxic})

    schema = "doc_id long, score double, spans array<struct<start: int, end: int, probability: double>>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
