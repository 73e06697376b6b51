"""Benchmark items in training text, found by BM25 with block-max WAND.

The test items form an inverted index of BM25 weights.  Overlapping passages
of every document are its queries.  Weights are shares of the item's own
score, so a passage that holds the whole item scores 1.  WAND skips items, and
whole blocks of postings, whose upper bounds cannot reach the threshold; all
items above it are then checked word by word for question and answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import stored

LEAST_SCORE = 0.6  # share of an item's own BM25 score that a passage must reach
LEAST_OVERLAP = 0.8  # share of the shingles of question and answer that it must hold
SHINGLE_WORDS = 5
INDEX_ITEMS = 4_000  # items of one index; a larger benchmark is searched index by index
BLOCK = 64  # postings that share an upper bound
RANGES = 128  # ranges of items for which whole passages are bounded first
K1, B = 1.2, 0.75

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before the last sentence, and words of the last sentence.

    A text of one sentence is both question and answer.
    """
    parts = [w for w in map(words_of, re.split(r"(?<=[.!?])\s+", text)) if w]
    if len(parts) < 2:
        return (parts or [[]])[0], (parts or [[]])[0]
    return [w for part in parts[:-1] for w in part], parts[-1]


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of a part's distinct word shingles that the passage holds."""
    n = min(SHINGLE_WORDS, len(part))
    wanted = {tuple(part[i : i + n]) for i in range(len(part) - n + 1)}
    held = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)}
    return len(wanted & held) / len(wanted)


class ItemIndex:
    """Inverted index of test items with an upper bound for each block of postings.

    How rare a word is, and how long an item is on average, is a matter of the
    whole benchmark.  If ``items`` are a part of it, both are given.
    """

    def __init__(
        self,
        items: list[tuple[int, str]],
        holders: dict[str, int] | None = None,
        all_items: int | None = None,
        mean_words: float | None = None,
    ):
        # Items of like length stand together: their weights, and so the bounds of a range, are alike.
        items = sorted(((i, text) for i, text in items if words_of(text)), key=lambda item: (len(words_of(item[1])), item))
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        counts = [Counter(words_of(text)) for _, text in items]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=0)
        seen = holders or Counter(word for c in counts for word in c)
        known, mean = all_items or len(items), mean_words or sum(sizes) / max(1, len(sizes))
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for item, (count, size) in enumerate(zip(counts, sizes)):
            weights = {
                word: math.log(1 + (known - seen[word] + 0.5) / (seen[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean))
                for word, n in count.items()
            }
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((item, weight / own))
        self.terms = {word: t for t, word in enumerate(postings)}
        self.items = [[i for i, _ in p] for p in postings.values()]
        self.weights = [[w for _, w in p] for p in postings.values()]
        self.block_max = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.most = [max(b) for b in self.block_max]
        # The largest weight of each term in each range of items; the last row is for other words.
        self.range_max = np.zeros((len(postings) + 1, RANGES), "float32")
        for t, posting in enumerate(postings.values()):
            for item, weight in posting:
                k = item * RANGES // len(items)
                self.range_max[t, k] = max(self.range_max[t, k], weight)

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """All items that score at least ``least`` for a set of terms: (item, score)."""
        at = dict.fromkeys(terms, 0)
        items, most = self.items, self.most
        while True:
            order = sorted((items[t][p], t) for t, p in at.items() if p < len(items[t]))
            bound, pivot = 0.0, None
            for k, (item, t) in enumerate(order):
                bound += most[t]
                if bound >= least:
                    pivot = item
                    while k + 1 < len(order) and order[k + 1][0] == pivot:
                        k += 1
                    break
            if pivot is None:
                return
            ahead = order[: k + 1]
            for _, t in ahead:
                at[t] = bisect_left(items[t], pivot, at[t])
            inside = [t for _, t in ahead if at[t] < len(items[t])]
            if sum(self.block_max[t][at[t] // BLOCK] for t in inside) < least:
                # No item before the first block ends, or the next list begins, can reach the threshold.
                ends = [items[t][min(len(items[t]), (at[t] // BLOCK + 1) * BLOCK) - 1] + 1 for t in inside]
                following = order[k + 1][0] if k + 1 < len(order) else len(self.ids)
                target = max(pivot + 1, min([*ends, following]))
            else:
                score = sum(self.weights[t][at[t]] for t in inside if items[t][at[t]] == pivot)
                if score >= least:
                    yield pivot, score
                target = pivot + 1
            for t in inside:
                at[t] = bisect_left(items[t], target, at[t])

    def matches(self, text: str | None, least: float, least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items found in a text: item -> (score, question overlap, answer overlap), the best passage's."""
        words = words_of(text)
        found: dict[int, tuple[float, float, float]] = {}
        if not words or not self.ids:
            return found
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), "int64", len(words))
        # Passages are pairs of neighbouring stretches, each as long as the longest item: every item lies whole in one.
        step = self.longest
        known = np.flatnonzero(terms >= 0)
        pairs = np.unique((known // step) * len(self.terms) + terms[known])  # a term counts once in a stretch
        stretch, term = np.divmod(pairs, len(self.terms))
        first = np.searchsorted(stretch, np.arange(-(-len(words) // step) + 1))
        bounds = np.add.reduceat(self.range_max[np.r_[term, -1]], first[:-1], axis=0)
        bounds[first[:-1] == first[1:]] = 0
        if len(bounds) > 1:
            bounds = bounds[:-1] + bounds[1:]
        for k in np.flatnonzero(bounds.max(axis=1) >= least - 1e-5):
            inside = np.unique(term[first[k] : first[min(k + 2, len(first) - 1)]])
            if self.range_max[inside].sum(axis=0).max() < least - 1e-5:
                continue  # only terms that stand in both stretches brought it this far
            passage = words[k * step : (k + 2) * step]
            for item, score in self.search(inside.tolist(), least - 1e-9):
                shares = tuple(overlap(part, passage) for part in self.parts[item])
                if min(shares) >= least_overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _search(shared, least: float, least_overlap: float):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            rows = [
                (doc_id, index.ids[item], *scores)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for item, scores in index.matches(text, least, least_overlap).items()
            ]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def _distinct_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        split = [(item, text, words_of(text)) for item, text in zip(batch["item_id"], batch["text"])]
        rows = [(item, text, len(words), word) for item, text, words in split for word in set(words)]
        if rows:
            yield pd.DataFrame(rows, columns=["item_id", "text", "words", "word"])


def _indexes(benchmark: DataFrame, index_items: int) -> Iterator[Broadcast]:
    """Indexes of about ``index_items`` items each, ready for all tasks."""
    spark = benchmark.sparkSession
    words = (
        benchmark.where("item_id is not null and text is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), "text")
        .distinct()
        .mapInPandas(_distinct_words, "item_id long, text string, words long, word string")
    )
    holders = words.groupBy("word").agg(F.count("*").alias("holders"))
    items = stored(
        words.join(holders, "word")
        .groupBy("item_id", "text", "words")
        .agg(F.collect_list(F.struct("word", "holders")).alias("holders")),
        "benchmark-items",
    )
    count, mean = items.agg(F.count("*"), F.avg("words")).first()
    parts = -(-count // index_items)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known = {word: n for r in rows for word, n in r["holders"]}
        yield spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows], known, count, mean))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = LEAST_SCORE,
    least_overlap: float = LEAST_OVERLAP,
    index_items: int = INDEX_ITEMS,
) -> DataFrame:
    """Find test items in documents: doc_id, item_id, score, question_overlap, answer_overlap.

    ``benchmark`` has item_id and text.  One row for each document and item
    that it holds.  Items without words, null texts and documents without
    text match nothing; case and punctuation do not matter.  A benchmark of
    more than ``index_items`` items is cut into indexes of about that size,
    each sent to the executors in turn; scores do not depend on the cut.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.where("text is not null").select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, index_items):
        found = found.union(texts.mapInPandas(_search(index, least, least_overlap), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """Drop the documents that hold a test item.

    Each row is judged by its own text, whatever its doc_id.
    """

    def clean_of(index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not index.value.matches(text, LEAST_SCORE, LEAST_OVERLAP) for text in texts], dtype="bool")

        return clean("text")

    for index in _indexes(benchmark, index_items):
        docs = docs.where(clean_of(index))
    return docs
