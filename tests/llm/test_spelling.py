import random

from vitalake.llm.spelling import PositionIndex, count_words, group_variants, half_keys, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary(draw, size):
    return sorted({"".join(draw.choices("abü", k=draw.randint(7, 10))) for _ in range(size)})


def test_index_finds_the_words_within_one_edit():
    draw = random.Random(1)
    words = vocabulary(draw, 400)
    index = PositionIndex(words)
    for word in words + ["a", "ab" * 6]:
        found = {w for i, w in enumerate(words) if index.near(word) >> i & 1}
        assert found == {w for w in words if w == word or one_edit(word, w)}


def test_near_words_share_a_key():
    words = vocabulary(random.Random(2), 300)
    for a in words:
        assert all(set(half_keys(a)) & set(half_keys(b)) for b in words if one_edit(a, b))


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    uses = {w: draw.choice([2, 3, 25, 30, 400, 5000]) for w in vocabulary(draw, 500)}
    expected = {}
    for word, n in uses.items():
        near = [w for w in uses if one_edit(word, w)]
        best = min(near, key=lambda w: (-uses[w], w), default=None)
        form = best if best is not None and uses[best] >= 10 * n else None
        expected[word] = (form, n, len(near), uses[best] if form else None)
    root = {}
    for word in uses:
        root[word] = word
        while expected[root[word]][0]:
            root[word] = expected[root[word]][0]
    assert any(expected[r[0]][0] for r in expected.values() if r[0])  # chains of more than one step
    words = spark.createDataFrame(list(uses.items()) + [(None, 5)], "word string, n long")
    for group in (7, 20_000):
        rows = {r["word"]: r for r in group_variants(words, group=group).collect()}
        assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in rows.items()} == expected
        assert {w: r["root"] for w, r in rows.items()} == root


def test_counted_words(make_docs):
    texts = [None, "", "Straße STRASSEN, Größere größere\nGrÖßere", "strassen-strassen2strassen short", "x" * 100_000, "x" * 100_000]
    found = {r["word"]: r["n"] for r in count_words(make_docs(texts)).collect()}
    assert found == {"strassen": 4, "größere": 2, "x" * 100_000: 2}
    assert words_of("AÀ_b") == ["aÀ", "b"]
    assert group_variants(count_words(make_docs([]))).count() == 0
