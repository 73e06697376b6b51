"""Join keys of lines: two lines that are nearly equal share at least one.

Lines within ``MAX_EDITS`` character edits share one of the segments into
which one of them is cut, if there is one segment more than edits.  Every line
gives a key for each of its segments, and for each substring of the right
length that could match a segment of a line as long or slightly shorter.
Words are cut in the same way where one word edit is allowed.

Longer lines have a run of equal words, whatever the edits.  Of all word
shingles in a run the longest one is a key of both lines, so keys grow only as
fast as lines do, and few lines share one by chance.

All lines of a batch are worked on at once, through rolling hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MAX_EDITS = 2
WORDS_PER_EDIT = 14
SHINGLE_WORDS = 3
LONG_WORDS = 2 * (WORDS_PER_EDIT - 1)  # words from which a line is matched by shingles
LONGEST_RUN = 2000  # words from which the shared run no longer grows
ANYWHERE = -1

BASE = np.uint64(0x5851F42D4C957F2D)  # odd, so it has an inverse
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _spread(x: np.ndarray) -> np.ndarray:
    x = x * SPREAD
    return (x ^ (x >> np.uint64(31))) * SPREAD


@lru_cache(8)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(count, x)]) for x in (BASE, INVERSE))


class Sequences:
    """Many sequences of values, one after another, with the hash of any part of them."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        power, self._inverse = _powers(1 << len(values).bit_length())
        self.sums = np.r_[np.uint64(0), np.cumsum(_spread(values.astype("uint64")) * power[: len(values)])]
        self.starts, self.sizes = starts, sizes

    def parts(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Hashes of the parts that start at ``at``; equal parts have equal hashes wherever they stand."""
        return _spread((self.sums[at + size] - self.sums[at]) * self._inverse[at])


def segment_keys(lines: Sequences, chosen: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments of the chosen lines and of the parts that may match one: (keys, lines)."""
    starts, sizes = lines.starts[chosen], lines.sizes[chosen]
    keys, owners = [], []
    for shorter in range(edits + 1):
        length = sizes - shorter
        for i in range(edits + 1):
            cut = i * length // (edits + 1)
            width = (i + 1) * length // (edits + 1) - cut
            # Edits left of the segment shift it by at most i, edits right of it by at most the rest.
            low = np.maximum(0, np.maximum(cut - i, cut + shorter - (edits - i)))
            high = np.minimum(sizes - width, np.minimum(cut + i, cut + shorter + (edits - i)))
            for at in (low + step for step in range(2 * edits + 1)):
                fits = np.flatnonzero((at <= high) & (length >= 0))
                part = lines.parts(starts[fits] + at[fits], width[fits])
                keys.append(part ^ _spread((length[fits] * (edits + 1) + i).astype("uint64")))
                owners.append(chosen[fits])
    return np.concatenate(keys), np.concatenate(owners)


@lru_cache(1)
def shared_runs() -> np.ndarray:
    """Equal words in a row that nearly equal lines share at least, by the words of the longer line."""
    words = np.arange(LONGEST_RUN + 1)
    edits = words // WORDS_PER_EDIT
    by_words = -(-(words - edits) // (edits + 1))
    by_chars = -(-(words - 2 * MAX_EDITS) // (MAX_EDITS + 1))  # an edit of a space changes two words
    runs = np.minimum.accumulate(np.minimum(by_words, by_chars)[::-1])[::-1].copy()
    runs[:LONG_WORDS + 2] = runs[LONG_WORDS + 2]
    return runs


def shingle_keys(words: Sequences, letters: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest word shingle of every run that lines may share: (keys, lines, words before it).

    ``letters`` has the number of letters before each word.  Equal lengths
    are decided by hash.
    """
    at = np.arange(max(0, len(letters) - SHINGLE_WORDS))
    length = np.minimum(letters[at + SHINGLE_WORDS] - letters[at], 255).astype("uint64")
    ranks = ((np.uint64(255) - length) << np.uint64(56)) | (words.parts(at, SHINGLE_WORDS) >> np.uint64(8))
    runs = shared_runs()[np.minimum(words.sizes[chosen], LONGEST_RUN)]
    keys, owners, places = [np.empty(0, "uint64")], [np.empty(0, "int64")], [np.empty(0, "int64")]
    for run in np.unique(runs):
        lines = chosen[runs == run]
        windows = words.sizes[lines] - run + 1
        owner = np.repeat(lines, windows)
        first = np.arange(len(owner)) + np.repeat(words.starts[lines] - np.cumsum(windows) + windows, windows)
        least, at = ranks[first], first
        for step in range(1, run - SHINGLE_WORDS + 1):
            after = first + step
            at = np.where(ranks[after] < least, after, at)
            least = ranks[at]
        new = np.r_[True, at[1:] != at[:-1]][: len(at)]
        keys.append(least[new])
        owners.append(owner[new])
        places.append(at[new] - words.starts[owner[new]])
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(places)


def reach(words: np.ndarray) -> np.ndarray:
    """How far nearly equal lines differ in their words, and a shared shingle in its place, at most."""
    return np.maximum(MAX_EDITS, words // WORDS_PER_EDIT)


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all given lines, none of which holds a line break.

    Returns the keys, the positions of their lines, the words of these lines,
    and the number of words before a shared shingle (``ANYWHERE`` for segments
    and for shingles that a line repeats).
    """
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, lines), "int64", len(lines))
    chars = Sequences(codes, np.cumsum(sizes + 1) - sizes - 1, sizes)
    gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, gap].astype("int8")))  # a word's start, its end, and so on
    first, size = edges[::2], edges[1::2] - edges[::2]
    counts = np.bincount(np.searchsorted(chars.starts, first, "right") - 1, minlength=len(lines))
    words = Sequences(chars.parts(first, size), np.cumsum(counts) - counts, counts)
    by_chars, char_owners = segment_keys(chars, np.flatnonzero(counts < LONG_WORDS + 2), MAX_EDITS)
    one_edit = np.flatnonzero((counts >= WORDS_PER_EDIT - 1) & (counts < 2 * WORDS_PER_EDIT))
    by_words, word_owners = segment_keys(words, one_edit, 1)
    shingles, shingle_owners, places = shingle_keys(words, np.r_[0, np.cumsum(size)], np.flatnonzero(counts >= LONG_WORDS))
    owners = np.concatenate([char_owners, word_owners, shingle_owners])
    places = np.concatenate([np.full(len(owners) - len(places), ANYWHERE), places])
    keys = np.concatenate([by_chars, by_words, shingles])
    order = np.lexsort((keys, owners))
    keys, owners, places = keys[order], owners[order], places[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][: len(keys)]
    places = np.where(np.r_[new[1:], True][: len(keys)], places, ANYWHERE)  # a shingle that a line repeats
    return keys[new], owners[new], counts[owners[new]], places[new]
