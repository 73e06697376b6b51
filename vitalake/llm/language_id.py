"""Language identification by cross-parsing.

A text is cut into phrases, each the longest match with text known to be in a
language; the language that needs the fewest phrases for its letters wins.
A suffix automaton of each language's sample finds the longest matches in one
pass.  Phrases end at word boundaries, so a word's count is worked out once
and reused wherever the word recurs.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 60  # labelled documents that teach one language, about
SAMPLE_CHARS = 40_000  # characters of distinct words kept for one language
WORDS_HELD = 400_000  # words whose phrase counts a task keeps

_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), "bool", sys.maxunicode + 1)


def letter_runs(text: str) -> list[str]:
    """The words of a text: its longest runs of letters, in order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(_LETTER[codes], codes, np.uint32(ord(" "))).tobytes().decode("utf-32-le").split()


class SuffixAutomaton:
    """All substrings of a text, as a state machine."""

    def __init__(self, text: str):
        self.next, self.link, self.length = [{}], [-1], [0]
        last = 0
        for ch in text:
            last = self._append(last, ch)

    def _state(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _append(self, last: int, ch: str) -> int:
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and ch not in self.next[at]:
            self.next[at][ch] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][ch]
            if self.length[target] > self.length[at] + 1:
                clone = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
                while at >= 0 and self.next[at].get(ch) == target:
                    self.next[at][ch] = clone
                    at = self.link[at]
                self.link[target] = target = clone
            self.link[new] = target
        return new

    def phrases(self, text: str) -> int:
        """Number of longest-match phrases that make up ``text``."""
        edges, state, count = self.next, 0, 0
        for ch in text:
            following = edges[state].get(ch)
            if following is None:
                count += state != 0
                following = edges[0].get(ch, 0)
                count += following == 0  # a letter that the sample lacks is a phrase of its own
            state = following
        return count + (state != 0)


@lru_cache(4)
def _automata(samples: tuple[tuple[str, str], ...]) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(text) for _, text in samples]


def learn(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> tuple:
    """Samples of each language: ((lang, words), ...), sorted by language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  About
    ``docs_per_language`` documents are drawn by a hash of their id, whatever
    the size of the table, and ``chars`` characters of their distinct words
    are kept, spread evenly over them.  A document's words are drawn by hash
    from its whole text.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = (F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 40) - 1)) / F.lit(float(1 << 40))) * F.col("n")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    shuffled = F.array_sort(F.transform(words, lambda w: F.struct(F.xxhash64("doc_id", w).alias("h"), w.alias("word"))))
    drawn = known.join(F.broadcast(sizes), "lang").where(draw < 2 * docs_per_language)
    share = max(1, chars // docs_per_language)
    picked = drawn.select("lang", "doc_id", F.slice(shuffled, 1, share // 4 + 1)["word"].alias("words"))
    samples: dict[str, dict[str, None]] = {}
    used: Counter = Counter()
    for row in picked.orderBy("lang", F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        held = samples.setdefault(row["lang"], {})
        for word in row["words"]:
            if used[row["lang"]] < chars and word not in held:
                held[word] = None
                used[row["lang"]] += len(word) + 2
    return tuple((lang, " " + "  ".join(held) + " ") for lang, held in sorted(samples.items()) if held)


def _predict(samples: tuple):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = _automata(samples)
        places: dict[str, int] = {}
        counts = np.zeros((0, len(automata)), "int32")
        for batch in batches:
            langs, scores = [], []
            tallies = [Counter(letter_runs((text or "").lower())) for text in batch["text"]]
            if len(places) > WORDS_HELD:
                places, counts = {}, counts[:0]
            new = {word for tally in tallies for word in tally if word not in places}
            if new and automata:
                places.update(zip(new, range(len(places), len(places) + len(new))))
                fresh = [[a.phrases(f" {word} ") for a in automata] for word in new]
                counts = np.concatenate([counts, np.array(fresh, "int32").reshape(-1, len(automata))])
            for tally in tallies:
                if not tally or not automata:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                at = np.fromiter(map(places.__getitem__, tally), "int64", len(tally))
                times = np.fromiter(tally.values(), "int64", len(tally))
                phrases = times @ counts[at]
                best = int(phrases.argmin())
                rest = np.delete(phrases, best)
                langs.append(samples[best][0])
                scores.append(1.0 - phrases[best] / rest.min() if len(rest) else 1.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": langs, "score": scores})

    return run


def predict_language(docs: DataFrame, samples: tuple) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score.

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without
    letters, or if nothing was learned.  ``score`` is the share of phrases
    that the best language saves against the second best (1 if there is one
    language); ties go to the first language in order.  Only ``doc_id`` and
    ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _predict(samples), "doc_id long, lang_pred string, score double"
    )
