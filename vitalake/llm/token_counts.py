"""Token counts without token ids.

A byte-level BPE never merges across pre-tokens, so a text has as many tokens
as its pre-tokens have pieces.  Pieces are counted once for each distinct
pre-token of the corpus, and documents join those counts by their pre-token
frequencies.  The most used pre-tokens, a bounded number, are looked up where
the document is read; only the rest is shuffled, so no task gets a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalake.llm.common import stored

# The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"  # one token wherever it stands in a text
COMMON = 300_000  # pre-tokens that every task looks up by itself
COMMON_BYTES = 64  # longer pre-tokens are always joined
HELD = 500_000  # distinct pre-tokens that a task counts before it passes them on


@lru_cache(2)
def _tokenizer(model: str) -> Tokenizer:
    return Tokenizer.from_str(model)


@lru_cache(1)
def _splitter() -> Callable[[str], list[str]]:
    return regex.compile(PATTERN).findall


def pre_tokens(text: str | None) -> list[str]:
    """Pre-tokens of a text; a special string is a pre-token of its own."""
    split = _splitter()
    if text is None:
        return []
    if SPECIAL not in text:
        return split(text)
    first, *rest = text.split(SPECIAL)
    return split(first) + [token for part in rest for token in (SPECIAL, *split(part))]


def _distinct(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter = Counter()

    def frame() -> pd.DataFrame:
        return pd.DataFrame({"token": list(held.keys()), "uses": list(held.values())})

    for batch in batches:
        for text in batch["text"]:
            held.update(pre_tokens(text))
            if len(held) > HELD:
                yield frame()
                held.clear()
    if held:
        yield frame()


def _pieces(model: str):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(model).encode_batch
        for batch in batches:
            encoded = encode(batch["token"].tolist(), add_special_tokens=False)
            yield batch.assign(pieces=[len(e) for e in encoded])

    return run


def _frequencies(common):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = common.value
        for batch in batches:
            ids, tokens, times = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total = 0
                for token, n in Counter(pre_tokens(text)).items():
                    pieces = known.get(token)
                    if pieces is None:
                        ids.append(doc_id)
                        tokens.append(token)
                        times.append(n)
                    else:
                        total += n * pieces
                # What was looked up goes along under a name that no other document uses.
                ids.append(doc_id)
                tokens.append(f"\0{doc_id}\0")
                times.append(total)
            yield pd.DataFrame({"doc_id": ids, "token": tokens, "times": times})

    return run


def _most_used(pieces: DataFrame, rows: int) -> dict[str, int]:
    """Pieces of the most used pre-tokens, ``rows`` at most.

    They are cut off at a number of uses, so that no others reach Spark's
    driver.  Which ones they are decides the speed, never the counts.
    """
    step = F.floor(F.log2("uses") * 5).cast("int")  # under 320 steps, whatever the uses
    chosen, least = 0, None
    for size, n in pieces.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if chosen + n > rows:
            break
        chosen, least = chosen + n, size
    if least is None:
        return {}
    top = pieces.where(step >= least).select("token", "pieces").toPandas()
    return dict(zip(top["token"], top["pieces"].tolist()))


def count_tokens(docs: DataFrame, model: str, common: int = COMMON) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``model`` is the JSON of a byte-level BPE tokenizer that splits by
    ``PATTERN``.  No special tokens are added, and nothing is cut or padded.
    A null text counts as empty, with 0 bytes and 0 tokens; repeated doc_ids
    are counted together, rows without one are left out; other columns are
    not read.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(
        texts.select("text")
        .mapInPandas(_distinct, "token string, uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
        .mapInPandas(_pieces(model), "token string, uses long, pieces long"),
        "pre-tokens",
    )
    known = spark.sparkContext.broadcast(_most_used(pieces.where(F.octet_length("token") <= COMMON_BYTES), common))
    rows = texts.mapInPandas(_frequencies(known), "doc_id long, token string, times long")
    sums = (
        rows.join(pieces.select("token", "pieces"), "token", "left")
        .groupBy("doc_id")
        .agg(F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
    )
    sizes = texts.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_bytes"))
    return sizes.join(sums, "doc_id").select("doc_id", "n_bytes", "n_tokens")
