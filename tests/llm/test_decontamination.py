import random

from vitalake.llm.decontamination import ItemIndex, contaminated, drop_contaminated, words_of

WORDS = [f"w{i}" for i in range(300)]


def sentence(draw, n):
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


def test_search_finds_all_items_above_the_threshold():
    draw = random.Random(8)
    items = [(i, sentence(draw, draw.randint(3, 12))) for i in range(400)]
    index = ItemIndex(items)
    for _ in range(150):
        terms = sorted({index.terms[w] for w in draw.sample(list(index.terms), 40)})
        scores = [0.0] * len(items)
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t]):
                scores[item] += weight
        for least in (0.2, 0.5):
            found = dict(index.search(terms, least))
            assert set(found) == {i for i, s in enumerate(scores) if s >= least}


def test_leaks(spark, make_docs):
    draw = random.Random(9)
    items = [(i, f"{sentence(draw, 20)} {sentence(draw, 8)}") for i in range(30)] + [(40, None), (41, "!!"), (42, "one two")]
    noise = [sentence(draw, 300) for _ in range(40)]
    texts = noise + [None, "", f"{noise[0]} {items[3][1].upper()} {noise[1]}", items[5][1], items[6][1].split(". ")[0] + ". " + noise[2]]
    texts += [noise[3] * 30 + items[7][1].replace(" ", "\n") + noise[4] * 30]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(make_docs(texts), benchmark).collect()}
    assert found == {(42, 3), (43, 5), (45, 7)}
    docs = make_docs(texts)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {42, 43, 45}
    assert contaminated(docs, benchmark.where("false")).count() == 0
    assert contaminated(make_docs([]), benchmark).count() == 0


def test_words_ignore_case_and_marks():
    assert words_of("It's A-b, É!") == ["it", "s", "a", "b", "é"] and words_of(None) == []


def test_scores_do_not_depend_on_the_number_of_indexes(spark, make_docs):
    draw = random.Random(10)
    items = [(i, f"{sentence(draw, 20)} {sentence(draw, 8)}") for i in range(60)]
    docs = make_docs([f"{sentence(draw, 40)} {text} {sentence(draw, 40)}" for _, text in items[::7]])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [
        sorted((r["doc_id"], r["item_id"], round(r["score"], 9)) for r in contaminated(docs, benchmark, index_items=n).collect())
        for n in (1000, 13)
    ]
    assert found[0] == found[1] and [r[:2] for r in found[0]] == [(k, 7 * k) for k in range(9)]
    assert drop_contaminated(docs, benchmark, index_items=13).count() == 0


def test_documents_are_judged_by_their_own_text(spark, make_docs):
    draw = random.Random(11)
    item, clean = f"{sentence(draw, 20)} {sentence(draw, 8)}", sentence(draw, 60)
    docs = make_docs([(None, item), (None, clean), (5, item), (5, clean)])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, clean), (5, clean)]
