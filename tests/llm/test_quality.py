import random

import numpy as np

from vitalake.llm.quality import fit, features, grade_documents, keep_good_documents, train


def corpus(n, seed):
    """Made-up documents: some carry a rude word, some are noise of marks."""
    draw, texts, labels = random.Random(seed), [], []
    for i in range(n):
        words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 7))) for _ in range(60)]
        kind = i % 5
        if kind == 0:
            words[draw.randrange(60)] = "blockhead"
        if kind == 1:
            words = [w + "***" for w in words]
        texts.append(" ".join(words))
        labels.append((i, 0 if kind == 1 else 1, 1 if kind == 0 else 0))
    return texts, labels


def test_held_out_selection(spark, make_docs):
    texts, labels = corpus(600, 1)
    model = train(make_docs(texts), spark.createDataFrame(labels + [(9999, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int"))
    assert (np.diff(model.thresholds) > 0).all()
    unseen, truth = corpus(300, 2)
    kept = {r["doc_id"]: r["keep"] for r in grade_documents(make_docs(unseen), model).collect()}
    good = {i: q == 1 and t == 0 for i, q, t in truth}
    assert np.mean([kept[i] == good[i] for i in good]) > 0.97


def test_tail_probabilities_fall_with_the_grade():
    model = fit([features("good"), features("bad"), features("mid")] * 20, np.array([2, 0, 1] * 20))
    tails = model.tails(np.array([-3.0, 0.0, 3.0]))
    assert (tails[:, 0] >= tails[:, 1]).all() and (np.diff(tails[:, 0]) > 0).all()


def test_without_labels_everything_stays(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = make_docs([None, "", "text"])
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
    assert keep_good_documents(make_docs([]), labels).count() == 0


def test_documents_are_judged_by_their_own_text(spark, make_docs):
    texts, labels = corpus(600, 3)
    good = [t for t, (_, q, toxic) in zip(texts, labels) if q and not toxic]
    bad = [t for t, (_, q, toxic) in zip(texts, labels) if toxic]
    docs = make_docs(list(enumerate(texts)) + [(None, good[0]), (None, bad[0]), (7000, good[1]), (7000, bad[1])])
    kept = keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert [r["text"] for r in kept.where("doc_id is null").collect()] == [good[0]]
    assert [r["text"] for r in kept.where("doc_id = 7000").collect()] == [good[1]]
