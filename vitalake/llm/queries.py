"""One query for each corpus operator, over the tables of a folder.

Each takes (spark, tables_dir) and covers the whole table that it is for.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    pieces,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from vitalake.llm.common import table

CONTEXT_TOKENS = 1024


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat, or nearly repeat, an earlier line, per document."""
    return line_dedup.duplicate_line_report(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one model context."""
    model = tokenizer_file("byte_bpe_50k.json").read_text("utf-8")
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.contaminated(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode(table(spark, tables_dir, "documents"))


def encode(docs: DataFrame) -> DataFrame:
    """Piece ids of the given documents, and whether they decode to the text: doc_id, ids, restored."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return pieces.encode_and_check(docs, model)


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether to keep it."""
    docs = table(spark, tables_dir, "documents")
    return quality.grade_documents(docs, quality.train(docs, table(spark, tables_dir, "labels")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_id.learn(docs.where(~held_out))
    return language_id.predict_language(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending words; a fifth of the labels is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
