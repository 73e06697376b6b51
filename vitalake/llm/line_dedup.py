"""Near-duplicate lines across documents.

Two lines are nearly equal if one becomes the other by ``MAX_EDITS`` inserted,
deleted or replaced characters, or by one such word for every
``WORDS_PER_EDIT`` words of the longer line.  So the limit grows with the line.

``line_keys`` gives every line keys, of which nearly equal lines share at
least one.  Lines that meet on a key are first compared by their numbers of
words and by where the shared shingle stands; only the others' texts are
fetched and compared by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import ne
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from vitalake.llm.common import connected_components, discard, earliest_row, merge_labels, stored, with_row_keys
from vitalake.llm.line_keys import ANYWHERE, MAX_EDITS, SPREAD, WORDS_PER_EDIT, line_keys, reach

LEAST_CHARS = 20  # shorter lines are headings, list marks and the like: they always stay
HELD = 200_000  # lines that a task remembers, so that it sends the keys of a common line once
CHARS_AT_ONCE = 500_000  # characters of the lines whose keys are worked out together
PIECE = 512  # lines of one key that are compared in one go; a larger key is cut into pieces
MAP_BITS = 256  # of a line's map of hashed words
FEW_EDITS = 40  # up to so many edits are looked for one by one
BUCKET_BITS = 11  # of a key's hash; keys are dealt into so many buckets that one holds a million at a few billion
KEYS_AT_ONCE = 1 << 18  # keys that a task deals into buckets together
KEYS_HELD = 4_000_000  # keys of a bucket among which those of single lines are found; a larger bucket is passed on whole


def _shared_start(a: Sequence, b: Sequence) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half - 1
    return low


def _within_few_edits(a: Sequence, b: Sequence, edits: int) -> bool:
    """The same as ``within_edits``, in a time that grows with the square of ``edits`` but hardly with the texts.

    ``reached`` has the most letters of ``a`` that some edits can use up, for
    every shift of ``b`` against ``a``.  Equal letters that follow are free.
    """
    shift = len(b) - len(a)
    reached = {0: _shared_start(a, b)}
    for done in range(1, edits + 1):
        left, before, reached = edits - done, reached, {}
        for by in range(max(-done, shift - left), min(done, shift + left) + 1):
            at = max(before.get(by, -2) + 1, before.get(by - 1, -1), before.get(by + 1, -2) + 1)
            at = min(at, len(a), len(b) - by)
            if at < len(a) and at + by < len(b) and a[at] == b[at + by]:
                at += _shared_start(a[at:], b[at + by :])
            reached[by] = at
        if reached.get(shift) == len(a):
            return True
    return False


def within_edits(a: Sequence, b: Sequence, edits: int = MAX_EDITS) -> bool:
    """True if ``a`` becomes ``b`` by at most ``edits`` insertions, deletions or replacements.

    The table of distances is worked out column by column, one letter of ``b``
    at a time.  Only the rows within ``edits`` of the diagonal can matter.
    Neighbouring rows differ by one at most, so two integers hold a column: a
    bit in ``up`` or ``down`` for each row that is one more or one less than
    the row before.  ``top`` is the distance in the row before the band.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    if len(a) == len(b) and sum(map(ne, a, b)) <= edits:
        return True  # replacements alone are enough, as in most near copies
    if edits <= FEW_EDITS:
        return _within_few_edits(a, b, edits)
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    places: dict = defaultdict(int)
    for at, letter in enumerate(a):
        places[letter] |= 1 << at
    band = (1 << (2 * edits + 1)) - 1
    last = (band + 1) >> 1
    up, down, top, first = band, 0, 0, 0
    for at, letter in enumerate(b):
        equal = (places.get(letter, 0) >> first) & band
        # Rows that are no more than the row before in the column before.
        level = ((((equal & up) + up) ^ up) | equal | down) & band
        more, less = down | (band & ~(level | up)), up & level
        more, less = (more << 1 | 1) & band, (less << 1) & band
        up, down = less | (band & ~(level | more)), more & level
        if at < edits + 1:
            top += 1
        else:
            top += 1 - (level & 1)
            up, down, first = up >> 1 | last, down >> 1, first + 1
        if top - down.bit_count() > edits:
            return False
    rows = (1 << (len(a) - first)) - 1
    return top + (up & rows).bit_count() - (down & rows).bit_count() <= edits


def within_word_edits(a: list[bytes], b: list[bytes]) -> bool:
    """True if the words ``a`` become ``b`` by one edit for every ``WORDS_PER_EDIT`` words of the longer."""
    edits = max(len(a), len(b)) // WORDS_PER_EDIT
    if not edits or abs(len(a) - len(b)) > edits:
        return False
    # Each word that only one of them has takes an edit.
    one, other = set(a), set(b)
    return len(one - other) <= edits and len(other - one) <= edits and within_edits(a, b, edits)


def spots(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A line's number of words and a key's place in it, as one number that sorts by words first."""
    return words << 32 | places & 0xFFFFFFFF


def _keys(least_chars: int):
    """Keys of all lines of a text, packed by bucket as rows of three numbers: key, spot and member."""

    def keys_of(lines: list[str], members: list[int]) -> np.ndarray:
        keys, owners, words, places = line_keys(lines)
        members = np.array(members, "uint64").view("int64")[owners]
        return np.stack([keys.view("int64"), spots(words, places), members], axis=1)

    def dealt(parts: list[np.ndarray]) -> pd.DataFrame:
        rows = np.concatenate(parts)
        buckets = (rows[:, 0].view("uint64") * SPREAD >> np.uint64(64 - BUCKET_BITS)).astype("uint16")
        rows = rows[np.argsort(buckets, kind="stable")]
        sizes = np.bincount(buckets)
        ends = np.cumsum(sizes)
        used = np.flatnonzero(sizes)
        return pd.DataFrame({"bucket": used, "rows": [rows[ends[i] - sizes[i] : ends[i]].tobytes() for i in used]})

    def keyed(batches: Iterable[pd.DataFrame]) -> Iterator[np.ndarray]:
        seen: set[int] = set()
        lines, members, chars = [], [], 0
        for batch in batches:
            for text in batch["text"]:
                for line in text.split("\n"):
                    if len(line) < least_chars:
                        continue
                    member = xxh64_intdigest(line.encode(), 42)
                    if member in seen:
                        continue
                    seen.add(member)
                    lines.append(line)
                    members.append(member)
                    chars += len(line)
                    if chars > CHARS_AT_ONCE:
                        yield keys_of(lines, members)
                        lines, members, chars = [], [], 0
            if len(seen) > HELD:
                seen = set()
        if lines:
            yield keys_of(lines, members)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for rows in keyed(batches):
            held.append(rows)
            size += len(rows)
            if size > KEYS_AT_ONCE:
                yield dealt(held)
                held, size = [], 0
        if held:
            yield dealt(held)

    return run


def _of_several_lines(rows: np.ndarray) -> np.ndarray:
    """The rows (key, spot, member) whose key more than one member has."""
    rows = rows[np.argsort(rows[:, 0])]
    key, member = rows[:, 0], rows[:, 2]
    same = key[1:] == key[:-1]
    group = np.r_[0, np.cumsum(~same)]
    several = np.zeros(group[-1] + 1, bool)
    several[group[1:][same & (member[1:] != member[:-1])]] = True
    return rows[several[group]]


def _shared(held: int):
    """From packed keys in order of buckets, make rows for the keys that several lines have."""

    def frame(rows: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["key", "spot", "member"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = (row for batch in batches for row in zip(batch["bucket"], batch["rows"]))
        for _, bucket in groupby(packed, key=lambda row: row[0]):
            parts, size, whole = [], 0, True
            for _, rows in bucket:
                parts.append(np.frombuffer(rows, "int64").reshape(-1, 3))
                size += len(parts[-1])
                if size > held:
                    yield frame(np.concatenate(parts))
                    parts, size, whole = [], 0, False
            if parts:
                rows = np.concatenate(parts)
                yield frame(_of_several_lines(rows) if whole else rows)

    return run


def shared_keys_of_lines(texts: DataFrame, least_chars: int = LEAST_CHARS, held: int = KEYS_HELD) -> DataFrame:
    """Keys that several lines of the texts have: (text) -> (key, spot, member).

    Most keys belong to a single line.  They are found among packed keys, so
    that only the others become rows to be sorted.  A bucket of more than
    ``held`` keys may keep keys of single lines, which do no harm.
    """
    packed = texts.select("text").mapInPandas(_keys(least_chars), "bucket int, rows binary")
    ordered = packed.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInPandas(_shared(held), "key long, spot long, member long")


def _meeting(words: np.ndarray, place: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Label the rows of each chain that may be of nearly equal lines: the smallest index of their group."""
    labels, at, step = np.arange(len(chains)), np.arange(len(chains)), 0
    while len(at):
        step += 1
        at = at[at + step < len(chains)]
        at = at[chains[at] == chains[at + step]]
        far = reach(words[at + step])
        one, other = place[at], place[at + step]
        near = (words[at + step] - words[at] <= far) & (
            (np.abs(one - other) <= far) | (one == ANYWHERE) | (other == ANYWHERE)
        )
        labels = merge_labels(labels, at[near], at[near] + step)
    return labels


def _groups(piece: int):
    """From rows sorted by key and spot, make groups in which all lines that may be nearly equal meet."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((3, 0), "int64")
        going, passed = None, 0  # name of a large group whose rows are passed on as they come, and their number
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.c_[held, batch[["key", "spot", "member"]].to_numpy("int64").T]
            if not rows.shape[1]:
                continue
            # Copies of a line in several tasks give its keys several times.
            rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]]
            key, spot, member = rows
            words, place = spot >> 32, spot.astype("int32").astype("int64")
            # A chain ends where the key changes or no longer line can be nearly equal.
            new = np.r_[True, (key[1:] != key[:-1]) | (words[1:] - words[:-1] > reach(words[1:]))]
            starts = np.flatnonzero(new)
            sizes = np.diff(np.r_[starts, len(key)])
            chains = np.repeat(np.arange(len(starts)), sizes)
            at = np.arange(len(key)) - starts[chains]
            names = key[starts] ^ words[starts]
            large = sizes > piece
            if going is not None:
                names[0], large[0] = going, True
                at[: sizes[0]] += passed
            last = len(starts) - 1
            wait = batch is not None and not large[last]
            passing = np.flatnonzero(large[chains])
            name = names[chains[passing]]
            yield pd.DataFrame({"home": name, "group": name, "piece": at[passing] // piece, "member": member[passing]})
            small = np.flatnonzero(~large[chains] & (sizes[chains] > 1) & ~(wait & (chains == last)))
            labels = _meeting(words[small], place[small], chains[small])
            order = np.argsort(labels, kind="stable")
            firsts = np.flatnonzero(np.r_[True, np.diff(labels[order]) != 0][: len(order)])
            if len(firsts):
                # Named by its members, so that lines that share many keys are compared once.
                members = member[small][order].view("uint64")
                sums = np.add.reduceat((members ^ (members >> np.uint64(29))) * SPREAD, firsts)
                counts = np.diff(np.r_[firsts, len(order)])
                use = np.repeat(counts > 1, counts)
                members = members.view("int64")
                homes = np.minimum.reduceat(members, firsts)
                home, name = (np.repeat(x, counts)[use] for x in (homes, sums.view("int64")))
                yield pd.DataFrame({"home": home, "group": name, "piece": 0, "member": members[use]})
            if large[last] and batch is not None:
                # The last row stays, so that the next one can continue its chain.
                going, passed, held = names[last], at[-1], rows[:, -1:]
            else:
                going, passed, held = None, 0, rows[:, starts[last] :]

    return run


def comparison_groups(keys: DataFrame, piece: int = PIECE) -> DataFrame:
    """Groups of lines to compare: (key, spot, member) -> (home, group, low, high, member).

    More than ``piece`` lines that share a key are cut into pieces and give a
    group (low, high) for every two of them, each a task's input of its own.
    Smaller groups with the same smallest member have one ``home``: they often
    share other members too, and one task need not compare these again.
    """
    ordered = keys.repartition("key").sortWithinPartitions("key", "spot", "member")
    pieces = stored(ordered.mapInPandas(_groups(piece), "home long, group long, piece long, member long").distinct(), "line-groups")
    last = pieces.where("piece > 0").groupBy("group").agg(F.max("piece").alias("last"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0)))).alias("other")
    groups = pieces.join(last, "group", "left").select("home", "group", "piece", "member", others)
    low, high = F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")
    found = groups.select("home", "group", low, high, "member")
    found.stored_at = pieces.stored_at
    return found


def word_maps(lines: list[list[bytes]]) -> np.ndarray:
    """A row of bits for each line, one bit for each word hash: is the number of words with it odd?

    An edited word changes two bits at most.
    """
    owners = np.repeat(np.arange(len(lines)), [len(words) for words in lines])
    hashes = np.fromiter(map(crc32, chain.from_iterable(lines)), "int64", len(owners)) % MAP_BITS
    odd = np.bincount(owners * MAP_BITS + hashes, minlength=len(lines) * MAP_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(-1, MAP_BITS), axis=1, bitorder="little")


def word_map(words: list[bytes]) -> int:
    """The bits of one line as a number."""
    return int.from_bytes(word_maps([words]).tobytes(), "little")


def _mapped(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [line.encode().split() for line in batch["line"]]
        yield batch.assign(words=list(map(len, words)), map=[bits.tobytes() for bits in word_maps(words)])


def _whole_groups(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Cut batches between groups only; each comes with the numbers of its rows' groups."""
    held = None
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        names = rows[["home", "group", "low", "high"]].to_numpy("int64")
        groups = np.r_[0, np.cumsum((names[1:] != names[:-1]).any(axis=1))]
        end = len(rows) if batch is None else int(np.searchsorted(groups, groups[-1]))
        held = rows.iloc[end:]
        if end:
            yield rows.iloc[:end], groups[:end]


def _links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link nearly equal lines of each group; the rows of a group come together.

    Numbers of words and characters and the maps of words rule out most pairs
    in bulk.  Of the others, only lines that are not linked yet are compared.
    """
    for rows, groups in _whole_groups(batches):
        line, digests = pd.factorize(rows["digest"])
        texts, words = rows["line"].to_list(), rows["words"].to_numpy("int64")
        chars = np.fromiter(map(len, texts), "int64", len(texts))
        maps = np.frombuffer(b"".join(rows["map"]), "<u8").reshape(len(rows), -1)
        labels, apart = np.arange(len(digests)), set()
        at, step = np.arange(len(rows)), 0
        while len(at):
            step += 1
            at = at[at + step < len(rows)]
            at = at[groups[at] == groups[at + step]]
            one, other = at, at + step
            open_ = labels[line[one]] != labels[line[other]]
            one, other = one[open_], other[open_]
            changed = np.bitwise_count(maps[one] ^ maps[other]).sum(axis=1, dtype="int64")
            edits = np.maximum(words[one], words[other]) // WORDS_PER_EDIT
            by_words = (np.abs(words[one] - words[other]) <= edits) & (changed <= 2 * edits)
            # An edited space changes two words into one, or one into two: two word edits, three bits.
            by_chars = (np.abs(chars[one] - chars[other]) <= MAX_EDITS) & (changed <= 3 * MAX_EDITS) & (edits < 2 * MAX_EDITS)
            near = np.flatnonzero(by_words | by_chars)
            for i, j, w, c in zip(*(x[near].tolist() for x in (one, other, by_words, by_chars))):
                a, b = sorted((int(line[i]), int(line[j])))
                if labels[a] == labels[b] or (a, b) in apart:
                    continue
                if (w and within_word_edits(texts[i].encode().split(), texts[j].encode().split())) or (
                    c and within_edits(texts[i], texts[j])
                ):
                    labels[labels == labels[b]] = labels[a]
                else:
                    apart.add((a, b))
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield pd.DataFrame({"a": digests[linked], "b": digests[labels[linked]]})


def kept_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The first line of each group of equal or nearly equal lines: doc_id, line_no.

    Lines are linked if they are within ``MAX_EDITS`` edits, or within the
    word edits that their length allows; groups follow links.
    First means the smallest doc_id, then the smallest line number (from 0).
    Rows that repeat a doc_id are documents of their own, and rows without one
    come last.
    Lines under ``least_chars`` characters are in no group and not returned.
    Null and empty texts have no lines.  Other columns are not read.
    """
    return _kept_lines(with_row_keys(docs), least_chars).select("doc_id", "line_no")


def _kept_lines(rows: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The same for documents with row keys: doc_id, _row, line_no."""
    texts = rows.where("doc.text is not null").select(F.col("doc.doc_id").cast("long").alias("doc_id"), "_row", "doc.text")
    lines = texts.select("doc_id", "_row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        F.char_length("line") >= least_chars
    )
    first = stored(
        lines.groupBy(F.unhex(F.md5("line")).alias("digest"), F.xxhash64("line").alias("member")).agg(
            earliest_row("line_no").alias("first")
        ),
        "lines",
    )
    groups = comparison_groups(shared_keys_of_lines(texts, least_chars))
    wanted = groups.select("member").distinct().join(first, "member").select("member", "digest", "first.*")
    wanted = stored(wanted, "line-candidates")
    # Stored by itself, so that the shuffle of all lines is gone before groups are put together.
    texts_wanted = wanted.join(lines, ["_row", "line_no"]).select("member", "digest", "line")
    candidates = stored(texts_wanted.mapInPandas(_mapped, "member long, digest binary, line string, words int, map binary"), "line-texts")
    discard(wanted)
    links = (
        groups.join(candidates, "member")
        .repartition("home", "low", "high")
        .sortWithinPartitions("home", "group", "low", "high")
        .mapInPandas(_links, "a binary, b binary")
    )
    components = connected_components(links)
    discard(groups, candidates)
    # Most lines are in no group, and need not be grouped.
    in_group = first["digest"] == components["node"]
    alone = first.join(components, in_group, "left_anti").select("first")
    earliest = first.join(components, in_group).groupBy("component").agg(F.min("first").alias("first")).select("first")
    return alone.union(earliest).select("first.doc_id", "first._row", "first.line_no")


def duplicate_line_report(docs: DataFrame) -> DataFrame:
    """Per row: lines, lines that repeat an earlier one, and the numbers of the lines that stay.

    Counted are lines of at least ``LEAST_CHARS`` characters; a document
    without any has zeros and an empty list.
    """
    rows = with_row_keys(docs)
    kept = _kept_lines(rows).groupBy("_row").agg(F.sort_array(F.collect_list("line_no")).alias("kept_lines"))
    counted = F.filter(F.split("doc.text", "\n"), lambda line: F.char_length(line) >= LEAST_CHARS)
    sizes = rows.select("doc.doc_id", "_row", F.greatest(F.coalesce(F.size(counted), F.lit(0)), F.lit(0)).alias("n_lines"))
    kept_or_none = F.coalesce("kept_lines", F.array().cast("array<int>"))
    return sizes.join(kept, "_row", "left").select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size(kept_or_none)).alias("n_repeated"), kept_or_none.alias("kept_lines")
    )


@F.pandas_udf(StringType())
def _without_repeats(texts: pd.Series, kept: pd.Series) -> pd.Series:
    def clean(text: str | None, numbers) -> str | None:
        if text is None:
            return None
        stay = set() if numbers is None else set(numbers)
        lines = text.split("\n")
        return "\n".join(x for i, x in enumerate(lines) if i in stay or len(x) < LEAST_CHARS)

    return pd.Series([clean(t, k) for t, k in zip(texts, kept)], dtype="object")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated and nearly repeated lines, all but the first of each group.

    Lines under ``LEAST_CHARS`` characters stay in documents that stay.  A
    document is dropped if it had longer lines, none of them stays, and each
    of its short lines also stands in an earlier document.  Columns stay as
    they are; ``n_chars``, if there, follows the new text.
    """
    rows = with_row_keys(docs)
    kept = _kept_lines(rows).groupBy("_row").agg(F.collect_list("line_no").alias("kept_lines"))
    short = rows.select("doc.doc_id", "_row", F.explode(F.split("doc.text", "\n")).alias("line")).where(
        (F.char_length("line") < LEAST_CHARS) & (F.trim("line") != "")
    )
    new_short = short.groupBy("line").agg(earliest_row().alias("first")).select("first._row").distinct()
    stays = kept.join(new_short.withColumn("new_short", F.lit(True)), "_row", "full")
    long_lines = F.exists(F.split("doc.text", "\n"), lambda line: F.char_length(line) >= LEAST_CHARS)
    cleaned = (
        rows.join(stays, "_row", "left")
        .where(F.coalesce(~long_lines, F.lit(True)) | F.expr("kept_lines is not null or new_short"))
        .select("doc", _without_repeats("doc.text", "kept_lines").alias("text"))
    )
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
