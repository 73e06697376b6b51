"""SimHash near-duplicate documents, found through Golay-code keys.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most two bits, one segment is equal in both, and the segment after it differs
in at most two bits.  The binary Golay code maps every 23-bit word to a
codeword at most three bits away.  Decoding a segment and each of its
one-bit neighbours gives it one to six codeword numbers, and two segments
within two bits of each other always share one, because the word halfway
between them is a neighbour of both.  The equal segment together with such a
codeword number is a join key of about 33 bits.  Fingerprints that meet on a
key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from vitalake.llm.common import (
    connected_components,
    earliest_row,
    members_of_keys,
    merge_labels,
    shared_keys,
    stored,
    with_looked_up,
    with_row_keys,
)

MAX_BITS = 2  # what the Golay keys cover
SHINGLE_WORDS = 3
SEED = 42
# (lowest bit, width) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY = 0b110001110101  # generator polynomial of the binary Golay code of length 23


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is
    set if more than half of the shingle hashes have it.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    last = ends[words - 1 :] or ends[-1:]
    hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, last)]
    ones = np.zeros(64, "int64")
    for i in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[i : i + (1 << 16)], "<u8").view("u1").reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    bits = (2 * ones > len(hashes)).astype("u1")
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


@lru_cache(1)
def _error_patterns() -> np.ndarray:
    """Error pattern of each of the 2048 remainders modulo the generator."""
    table = np.zeros(2048, "int64")
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            pattern = sum(1 << p for p in places)
            table[_remainder(np.array([pattern]))[0]] = pattern
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


def codewords_near(words: np.ndarray) -> np.ndarray:
    """Codeword numbers of each 23-bit word and of its 23 one-bit neighbours."""
    near = words[:, None] ^ np.r_[0, 1 << np.arange(23)][None, :]
    return (near ^ _error_patterns()[_remainder(near)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: (key, position of the fingerprint)."""
    parts = [(prints >> np.uint64(low)).astype("int64") & ((1 << width) - 1) for low, width in SEGMENTS]
    keys, owners = [], []
    for i, equal in enumerate(parts):
        codes = np.sort(codewords_near(parts[(i + 1) % 3]), axis=1)
        first = np.c_[np.ones(len(codes), bool), codes[:, 1:] != codes[:, :-1]]
        owner = np.nonzero(first)[0]
        keys.append((i << 34) | (equal[owner] << 12) | codes[first])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _fingerprints(words: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch["text"]], "uint64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view("int64")})

    return run


def _keys(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        keys, owner = golay_keys(prints.view("uint64"))
        yield pd.DataFrame({"key": keys, "member": prints[owner]})


def _links(max_bits: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, prints in members_of_keys(batches):
            labels = np.arange(len(prints))
            for i in range(0, len(prints), 256):
                bits = prints.view("uint64")
                far = np.bitwise_count(bits[i : i + 256, None] ^ bits[None, :])
                a, b = np.nonzero(far <= max_bits)
                labels = merge_labels(labels, a + i, b)
            linked = labels != np.arange(len(labels))
            if linked.any():
                yield pd.DataFrame({"a": prints[linked], "b": prints[labels[linked]]})

    return run


def print_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group fingerprints that differ in at most ``max_bits`` bits: print -> (print, group), one row for each."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    distinct = prints.select("print").distinct()
    keys = distinct.mapInPandas(_keys, "key long, member long")
    components = connected_components(shared_keys(keys).mapInPandas(_links(max_bits), "a long, b long"))
    return distinct.join(components, distinct["print"] == components["node"], "left").select(
        "print", F.coalesce("component", "print").alias("group")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id reachable over such links.  Null and empty texts, and
    texts of white space alone, have fingerprint zero and are linked like any
    other.  Rows without a doc_id are left out; other columns are not read.
    Work after fingerprinting is on distinct fingerprints, so exact copies
    cost nothing more, and a group of close fingerprints yields one link for
    each member, not one for each pair.
    """
    prints = stored(
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .mapInPandas(_fingerprints(shingle_words), "doc_id long, print long"),
        "fingerprints",
    )
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(print_groups(prints, max_bits), "print")
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stored(firsts.join(smallest, "group").select("print", "component_id"), "print-groups")
    return with_looked_up(prints, named, "print", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


@F.pandas_udf(LongType())
def _print_of(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], "uint64").view("int64"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id.

    Rows that repeat a doc_id are documents of their own.  One without a
    doc_id stays only if its group has none with one.
    """
    rows = with_row_keys(docs)
    prints = stored(
        rows.select(
            F.col("doc.doc_id").cast("long").alias("doc_id"), "_row", _print_of(F.col("doc.text").cast("binary")).alias("print")
        ),
        "fingerprints",
    )
    first = (
        prints.groupBy("print")
        .agg(earliest_row().alias("first"))
        .join(print_groups(prints), "print")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
        .select("first._row")
    )
    return rows.join(stored(first, "first-copies"), "_row", "left_semi").select("doc.*")
