"""Spelling variants of a corpus' words, by a bit-sliced position index.

Two words are near if they differ by one inserted, deleted or replaced
character.  One of the two halves of such words is then equal, so words meet in
groups that share a half and nearly share a length.  For every position and
letter, a group has a bit set of the words with this letter there.  A word is
read letter by letter against these sets.  A few operations a letter keep track
of all words of the group at once: those equal so far, and those that differ by
one replaced, one additional or one missing letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import stored

LEAST_CHARS = 7
LEAST_USES = 2
TIMES_MORE_USED = 10  # a word's form is used at least this many times more often
HELD = 300_000  # distinct words that a task counts before it passes them on
GROUP = 20_000  # words of one group that are indexed together; a larger group is cut into pieces

_WORD = re.compile("[a-zÀ-ÿ]+")


def words_of(text: str | None) -> list[str]:
    """Runs of Latin letters; A-Z are lower-cased, other letters stay as they are."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_uses: int = LEAST_USES) -> DataFrame:
    """Distinct words of all whole texts, with their number of uses: word, n.

    Shorter and rarer words are left out, and null texts have no words.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for text in batch["text"]:
                    held.update(w for w in words_of(text) if len(w) >= least_chars)
            if held and (batch is None or len(held) > HELD):
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


class PositionIndex:
    """For each position and letter, the set of words with that letter there, as the bits of an integer."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.sized: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.sized[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str) -> int:
        """The words within one edit of ``word``, itself included."""
        at, none = self.at.get, 0
        equal = sum(self.sized.values())
        replaced = more = less = none
        for i, letter in enumerate(word):
            here, after, before = at((i, letter), none), at((i + 1, letter), none), at((i - 1, letter), none)
            more = (more | equal) & after  # one letter more stands before this one
            less = less & before | equal  # this letter, or one before it, is missing
            replaced = replaced & here | equal
            equal &= here
        size = self.sized.get
        return (equal | replaced) & size(len(word), none) | (equal | more) & size(len(word) + 1, none) | less & size(len(word) - 1, none)


def half_keys(word: str) -> list[str]:
    """Keys of which near words share at least one: a half, where it stands, and the shorter word's length."""
    keys = []
    for size in (len(word) - 1, len(word)):
        half = size // 2
        keys += [f"{size}<{word[:half]}", f"{size}>{word[len(word) - half:]}"]
    return keys


def _keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        keys = [half_keys(word) for word in batch["word"]]
        yield pd.DataFrame(
            {
                "key": list(chain.from_iterable(keys)),
                "word": batch["word"].repeat([len(k) for k in keys]).to_numpy(),
                "n": batch["n"].repeat([len(k) for k in keys]).to_numpy(),
            }
        )


def _near_words(group: int):
    """For each word of a key: how many near words it meets there, and the most used of them."""

    def pieces(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        piece: list[tuple] = []
        for row in rows:
            piece.append(row)
            if len(piece) == group:
                yield piece
                piece = []
        if piece:
            yield piece

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        rows = (row for b in batches for row in zip(b["key"], b["word"], b["n"]))
        for key, members in groupby(rows, key=lambda row: row[0]):
            size, start = int(re.split("[<>]", key, maxsplit=1)[0]), "<" in key
            indexed = [([row[1:] for row in piece], None) for piece in pieces(members)]
            if sum(len(words) for words, _ in indexed) < 2:
                continue
            indexed = [(words, PositionIndex([w for w, _ in words])) for words, _ in indexed]
            for words, _ in indexed:
                for word, n in words:
                    near = []
                    for others, index in indexed:
                        bits = index.near(word)
                        while bits:
                            low = bits & -bits
                            bits ^= low
                            near.append(others[low.bit_length() - 1])
                    half = size // 2
                    near = [
                        (-m, other)
                        for other, m in near
                        # Each pair counts under one key: that of its shorter length, and of the first half if equal.
                        if other != word and min(len(word), len(other)) == size and (start or other[:half] != word[:half])
                    ]
                    if near:
                        found.append((word, len(near), *min(near)))
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["word", "n_near", "less", "near"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "n_near", "less", "near"])

    return run


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: (word, form) -> (word, root).

    Every form is used many times more often than its word, so chains are
    short; each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, times_more: int = TIMES_MORE_USED, group: int = GROUP) -> DataFrame:
    """Lead each word to the more common spelling that it is probably a variant of.

    ``words`` has distinct words and their uses, ``n``.  Returns word, form,
    root, n, n_near and form_n.  ``form`` is the most used of the words near
    it (of equals, the first in code-point order) if it is used at least
    ``times_more`` times as often, else null; ``root`` is where forms lead to,
    the word itself if it has none; ``n_near`` counts near words.  Rows
    without a word are left out.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    near = (
        words.mapInPandas(_keyed, "key string, word string, n long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_near_words(group), "word string, n_near long, less long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    )
    common = -F.col("best.less") >= F.col("n") * times_more
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
