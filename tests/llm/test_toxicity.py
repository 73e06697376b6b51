import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalake.llm.toxicity import Field, forward_backward, score_documents, train


def plain_marginals(energies, follows):
    """Sum over all ways to tag a sequence."""
    total, ones = 0.0, np.zeros(len(energies))
    for tags in product((0, 1), repeat=len(energies)):
        weight = np.exp(sum(e * t for e, t in zip(energies, tags)) + sum(follows[a][b] for a, b in zip((0, *tags), tags)))
        total += weight
        ones += weight * np.array(tags)
    return ones / total


def test_probabilities_equal_sums_over_all_taggings():
    draw = np.random.default_rng(1)
    for _ in range(60):
        size, follows, other = draw.integers(1, 9), draw.normal(size=(2, 2)), draw.normal()
        telling = np.flatnonzero(draw.random(size) < 0.4).tolist()
        energies = np.full(size, other)
        own = draw.normal(size=len(telling))
        energies[telling] += own
        expected = plain_marginals(energies, follows)
        assert np.allclose(forward_backward(energies[None, :], follows)[0][0], expected)
        field = Field({}, other, tuple(map(tuple, follows)))
        assert np.allclose(field.probabilities(telling, own.tolist(), int(size)), expected[telling])


@pytest.fixture(scope="module")
def rude(spark, make_docs):
    """Made-up documents: every fifth holds words that begin with an invented insult."""

    def corpus(n, seed):
        draw, texts = random.Random(seed), []
        for i in range(n):
            words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 150))]
            if i % 5 == 0:
                words[draw.randrange(len(words))] = draw.choice(["Blockhead", "dunder" + draw.choice(["head", "pate", "ly"])])
            texts.append(" ".join(words))
        return texts

    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return corpus, train(make_docs(corpus(900, 1)), labels)


def test_held_out_documents(rude, make_docs):
    corpus, model = rude
    texts = corpus(300, 2)
    for row in score_documents(make_docs(texts), model).collect():
        assert (row["score"] >= 0.5) == (row["doc_id"] % 5 == 0)
        words = [texts[row["doc_id"]][s["start"] : s["end"]].lower() for s in row["spans"]]
        assert all(w.startswith(("block", "dunder")) for w in words) and bool(words) == (row["doc_id"] % 5 == 0)


def test_odd_texts(rude, make_docs, spark):
    _, model = rude
    texts = [None, "", "½ 42 !!", "a " * 100_000 + "blockhead", "İİ Blockhead", "blockhead", "blockhead"]
    docs = make_docs(texts).withColumn("score", F.lit("x")).withColumn("spans", F.lit(1))
    rows = score_documents(docs, model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in rows] == [False] * 3 + [True] * 4
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [(s["start"], s["end"]) for s in rows[4]["spans"]] == [(3, 12)]
    assert score_documents(make_docs([]), model).count() == 0


def test_without_toxic_labels_everything_scores_zero(spark, make_docs):
    docs = make_docs(["blockhead", "text"])
    for labels in ([], [(0, 0), (1, 0)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r["score"] for r in score_documents(docs, model).collect()] == [0.0, 0.0]
