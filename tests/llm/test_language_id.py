import random
import sys
from time import process_time

from pyspark.sql import functions as F

from vitalake.llm.language_id import SuffixAutomaton, learn, letter_runs, predict_language


def test_phrases_are_longest_matches():
    draw = random.Random(1)
    for _ in range(500):
        known = "".join(draw.choice("abc ") for _ in range(draw.randint(0, 12)))
        text = "".join(draw.choice("abcd ") for _ in range(draw.randint(0, 12)))
        at = phrases = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in known:
                size += 1
            at, phrases = at + size, phrases + 1
        assert SuffixAutomaton(known).phrases(text) == phrases


def test_words_are_runs_of_letters_and_found_fast():
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    texts = [every, "a".join(every), "", "one two  3rd"]
    start = process_time()
    found = [letter_runs(text) for text in texts]
    between = process_time()
    assert found == ["".join(c if c.isalpha() else " " for c in text).split() for text in texts]
    assert between - start < process_time() - between


def test_held_out_accuracy(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    predicted = predict_language(docs.where(held_out), learn(docs.where(~held_out)))
    right = predicted.join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    total, hits = right.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert total > 40 and hits / total > 0.95


def test_odd_texts(make_docs):
    labelled = make_docs(["the cat sat"] * 3).withColumn("lang", F.lit("en"))
    texts = [None, "", "12 !! ½ ² Ⅷ", "the cat", "THE CAT", "cat " * 50_000]
    rows = predict_language(make_docs(texts), learn(labelled)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "en", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_words_are_drawn_from_whole_texts(make_docs):
    header = " ".join("abcdefgh"[i % 8] + "xyz"[i % 3] * (i // 8 + 1) for i in range(200))
    docs = make_docs([f"{header} ending{'abcdefghij'[i]}" for i in range(10)] + [" ".join(f"{'q' * i}end" for i in range(400))])
    ((_, words),) = learn(docs.withColumn("lang", F.lit("en")), 11, 11 * 400)
    assert any("q" * i + "end" in words for i in range(350, 400))


def test_nothing_learned(make_docs):
    nothing = learn(make_docs([None, "text without language"]))
    assert nothing == ()
    assert predict_language(make_docs(["abc"]), nothing).first()["lang_pred"] == "und"
    assert predict_language(make_docs([]), nothing).count() == 0
