"""SentencePiece encoding and decoding of whole documents.

White space is part of a piece only at its start, so a text's words are encoded
apart from each other.  Each distinct word is encoded once and its ids are put
wherever it stands.  A model of the BPE kind joins the neighbours whose union
has the best score until none is left in the piece table.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
WORDS_HELD = 400_000  # words whose ids a task keeps
LONG_WORD = 256  # characters from which a heap finds the next pair to join
NO_PIECE = float("inf")
NO_IDS = np.empty(0, "int32")

_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# A byte that is part of no character becomes one replacement character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Piece table of a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.normalize = (sp := SentencePieceProcessor(model_proto=model)).normalize
        ids = range(sp.vocab_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.unknown = sp.unk_id()
        self.texts[self.unknown] = " ⁇ ".encode()

    def merged(self, word: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost first, until none is a piece."""
        if len(word) >= LONG_WORD:
            return self._merged_by_heap(word)
        score, parts = self.scores.get, list(word)
        pairs = [score(a + b, NO_PIECE) for a, b in zip(parts, word[1:])]
        while pairs and (best := min(pairs)) != NO_PIECE:
            i = pairs.index(best)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = score(joined + parts[i + 1], NO_PIECE)
            if i:
                pairs[i - 1] = score(parts[i - 1] + joined, NO_PIECE)
        return parts

    def _merged_by_heap(self, word: str) -> list[str]:
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        scores = self.scores
        heap = [(scores[pair], i, pair) for i in range(len(parts) - 1) if (pair := word[i : i + 2]) in scores]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two has been joined with another since
            parts[i], parts[j] = pair, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (pair := parts[i] + parts[k]) in scores:
                    heappush(heap, (scores[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := parts[h] + parts[i]) in scores:
                heappush(heap, (scores[pair], h, pair))
        return [p for p in parts if p is not None]

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers; characters without a piece go byte by byte."""
        found = array("i")
        for part in self.merged(word):
            if part in self.ids:
                found.append(self.ids[part])
            else:
                found.extend(self.bytes.get(b, self.unknown) for b in part.encode())
        return found.tobytes()

    def encode(self, text: str, held: dict[str, bytes]) -> np.ndarray:
        words = _UNIT.findall(self.normalize(text))
        for word in words:
            if word not in held:
                held[word] = self.encode_word(word)
        return np.frombuffer(b"".join(map(held.__getitem__, words)), "int32")

    def decode(self, ids: list[int]) -> str:
        texts = [self.texts[i] for i in ids]
        if ids and ids[0] != self.bytes.get(ord(" ")):
            texts[0] = texts[0].removeprefix(b" ")  # the space that encoding puts before a text
        return b"".join(texts).decode("utf-8", "each-byte")


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(model, with_check: bool = False):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, held = _codec(model.value), {}
        for batch in batches:
            texts, found, restored = batch.column("text"), [], []
            for text in texts.to_pylist():
                found.append(NO_IDS if text is None else codec.encode(text, held))
                if with_check:
                    restored.append(None if text is None else codec.decode(found[-1].tolist()) == text)
                if len(held) > WORDS_HELD:
                    held = {}
            # Ids go to Spark as one flat array, not number by number.
            ends = np.cumsum([0, *map(len, found)]).astype("int32")
            ids = pa.ListArray.from_arrays(ends, np.concatenate([NO_IDS, *found]), mask=texts.is_null())
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if with_check:
                columns["restored"] = pa.array(restored, pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _decode(model):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids.tolist()) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": pd.Series(texts, dtype="object")})

    return run


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text: doc_id, ids (array of int).

    ``model`` is the content of a SentencePiece BPE model file.  No begin or
    end mark is added.  A null text has null ids, an empty one has none.
    Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(_encode(shared), "doc_id long, ids array<int>")


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text and decode its ids again: doc_id, ids, restored.

    ``restored`` tells whether the decoded text equals the original.  It does
    not where a text holds the mark that pieces use for a space.  A null text
    has null ids and a null ``restored``.  Otherwise as ``encode_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_encode(shared, with_check=True), "doc_id long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn ids back into text: doc_id, text.  Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select("doc_id", "ids").mapInPandas(_decode(shared), "doc_id long, text string")
