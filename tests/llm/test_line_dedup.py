import random

import numpy as np
from pyspark.sql import functions as F

from vitalake.llm import common
from vitalake.llm.line_dedup import (
    LEAST_CHARS,
    comparison_groups,
    drop_repeated_lines,
    duplicate_line_report,
    kept_lines,
    shared_keys_of_lines,
    spots,
    within_edits,
    within_word_edits,
    word_map,
)
from vitalake.llm.line_keys import ANYWHERE, Sequences, line_keys, reach, segment_keys


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        above, row[0] = row[:], i + 1
        for j, y in enumerate(b):
            row[j + 1] = min(above[j + 1] + 1, row[j] + 1, above[j] + (x != y))
    return row[-1]


def edited(draw, text, edits, letters="abc"):
    text = list(text)
    for _ in range(edits):
        at = draw.randint(0, len(text))
        if draw.random() < 0.5:
            text.insert(at, draw.choice(letters))
        elif text:
            text.pop(min(at, len(text) - 1))
    return "".join(text)


def test_distance_and_keys():
    draw = random.Random(4)
    texts = []
    for _ in range(4000):
        texts.append("".join(draw.choices("abc", k=draw.randint(0, 12))))
        texts.append(edited(draw, texts[-1], draw.randint(0, 4)))
    sizes = np.array([len(t) for t in texts])
    lines = Sequences(np.array([ord(c) for t in texts for c in t]), np.cumsum(sizes) - sizes, sizes)
    for edits in range(4):
        held = [set() for _ in texts]
        for key, owner in zip(*segment_keys(lines, np.arange(len(texts)), edits)):
            held[owner].add(key)
        for i in range(0, len(texts), 2):
            near = edit_distance(texts[i], texts[i + 1]) <= edits
            assert within_edits(texts[i], texts[i + 1], edits) == near
            assert not near or held[i] & held[i + 1]


def test_kept_lines_equal_brute_force(make_docs):
    draw = random.Random(5)
    base = ["".join(draw.choices("abcdefgh ", k=draw.randint(25, 60))) for _ in range(25)]
    texts = ["\n".join(edited(draw, draw.choice(base), draw.choice([0, 0, 1, 2, 4])) for _ in range(6)) for _ in range(40)]
    texts += [None, "", "short\nshort", texts[0]]
    lines = [(d, n, x) for d, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if len(x) >= LEAST_CHARS]
    group = list(range(len(lines)))
    near = [[j for j in range(len(lines)) if edit_distance(x, lines[j][2]) <= 2] for _, _, x in lines]
    while (closer := [min(group[j] for j in near[i]) for i in range(len(lines))]) != group:
        group = closer
    expected = {lines[i][:2] for i in set(group)}
    assert {tuple(r) for r in kept_lines(make_docs(texts)).collect()} == expected
    report = {r["doc_id"]: r for r in duplicate_line_report(make_docs(texts)).collect()}
    assert len(report) == len(texts)
    assert {(d, n) for d, r in report.items() for n in r["kept_lines"]} == expected
    assert sum(r["n_lines"] for r in report.values()) == len(lines)


def test_texts_without_repeats(make_docs):
    first = "a line that is long enough to count\nshort"
    texts = [first, first.split("\n")[0], "a line that is long enough to count!\nanother line of sufficient length", None, "", "ok\nok"]
    docs = make_docs(texts)
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cleaned.collect()}
    other = "another line of sufficient length"
    assert rows == {0: (first, len(first)), 2: (other, len(other)), 3: (None, None), 4: ("", 0), 5: ("ok\nok", 5)}
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_copies_leave_no_short_lines_behind(make_docs):
    text = "Contents\na line that is long enough to count\n\n- end"
    texts = [text, text, text + "\nnew here", "- end", "Contents\nanother line of sufficient length"]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert rows == {0: text, 2: "Contents\n\n- end\nnew here", 3: texts[3], 4: texts[4]}


def test_nearly_equal_lines_share_a_key_within_reach():
    draw = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    lines = []
    for _ in range(1500):
        a = draw.choices(words[: draw.choice([2, 30])], k=draw.randint(5, 130))
        b = list(a)
        for _ in range(draw.randint(0, len(a) // 14 + 1)):
            at = draw.randrange(len(b))
            b[at : at + draw.randint(0, 1)] = draw.choices(words, k=draw.randint(0, 1))
        lines += [" ".join(a), " ".join(b) if draw.random() < 0.7 else edited(draw, " ".join(a), 2, "w 1")]
    held = [{} for _ in lines]
    for key, owner, size, place in zip(*line_keys(lines)):
        held[owner][key] = (size, place)
    met = 0
    for i in range(0, len(lines), 2):
        a, b = (line.encode().split() for line in lines[i : i + 2])
        limit = max(len(a), len(b)) // 14
        by_words = limit > 0 and edit_distance(a, b) <= limit
        assert within_word_edits(a, b) == by_words
        if by_words or within_edits(lines[i], lines[i + 1]):
            met += 1
            far = reach(np.array([max(len(a), len(b))]))[0]
            assert (word_map(a) ^ word_map(b)).bit_count() <= (2 * limit if by_words else 6)
            assert abs(len(a) - len(b)) <= far
            shared = [(held[i][k][1], held[i + 1][k][1]) for k in held[i].keys() & held[i + 1].keys()]
            assert any(ANYWHERE in pair or abs(pair[0] - pair[1]) <= far for pair in shared)
    assert met > 750


def test_lines_of_a_frequent_key_all_meet(spark):
    rows = [(k, w, ANYWHERE if m % 2 else p, m) for k, w, p, ms in [(1, 20, 0, range(150)), (2, 30, 5, [7, 8]), (3, 9, 0, [9])] for m in ms]
    rows += [(4, 20, 0, 500), (4, 90, 0, 502), (5, 100, 0, 600), (5, 100, 40, 602)]  # too unlike to meet
    keys = spark.createDataFrame([(k, int(spots(w, p)), m) for k, w, p, m in rows * 2], "key long, spot long, member long")
    for piece in (16, 512):
        groups = comparison_groups(keys, piece).groupBy("group", "low", "high").agg(F.collect_set("member").alias("m"))
        met = set()
        for (members,) in groups.select("m").collect():
            assert len(members) <= max(2 * piece, 150 * (piece == 512))
            met |= {(a, b) for a in members for b in members if a < b}
        assert met == {(a, b) for b in range(150) for a in range(b)}


def test_only_keys_of_several_lines_are_sorted(make_docs):
    draw = random.Random(7)
    lines = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n)) for n in (8, 20, 60) for _ in range(20)]
    docs = make_docs([*lines, lines[0], lines[5] + "s", "another " + lines[45]])
    every = {tuple(r) for r in shared_keys_of_lines(docs, held=0).collect()}
    shared = {tuple(r) for r in shared_keys_of_lines(docs).collect()}
    members = {}
    for key, _, member in every:
        members.setdefault(key, set()).add(member)
    assert shared == {row for row in every if len(members[row[0]]) > 1}
    assert len({member for _, _, member in shared}) == 4 and len(every) > 10 * len(shared)


def test_long_lines_may_differ_in_more_words(make_docs):
    words = [f"word{i}" for i in range(60)]
    near, far = list(words), list(words)
    near[5:50:15] = ["replaced", "by", "others"]
    far[5:50:5] = ["many"] * 9
    texts = [" ".join(words), " ".join(near), " ".join(far), " ".join(words[:12]), " ".join(["another", *words[1:12]])]
    assert {r["doc_id"] for r in kept_lines(make_docs(texts)).collect()} == {0, 2, 3, 4}


def test_columns_with_clashing_names(make_docs):
    docs = make_docs(["a line that is long enough to count", "a line that is long enough to count"])
    for name in ("_row", "doc", "kept_lines", "new_short", "_metadata", "line", "first"):
        docs = docs.withColumn(name, F.lit(name))
    cleaned = drop_repeated_lines(docs).collect()
    assert [r["doc_id"] for r in cleaned] == [0]
    assert all(cleaned[0][name] == name for name in docs.columns[8:])


def test_rows_without_or_with_repeated_doc_id(make_docs):
    lines = [f"line {name} that is long enough to count" for name in ("one", "two", "three", "four")]
    docs = make_docs([(None, lines[0]), (None, lines[1]), (7, lines[1]), (7, lines[2]), (7, lines[2]), (8, lines[3])])
    rows = sorted(((r["doc_id"], r["text"]) for r in drop_repeated_lines(docs).collect()), key=lambda r: r[1])
    assert rows == sorted([(None, lines[0]), (7, lines[1]), (7, lines[2]), (8, lines[3])], key=lambda r: r[1])
    report = duplicate_line_report(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_repeated"]) for r in report) == [(0, 0), (0, 1), (7, 0), (7, 0), (7, 1), (8, 0)]


def test_lines_are_not_shuffled_together_with_their_groups(make_docs, plans_of_stored):
    plans = plans_of_stored(common)
    line = "one line of text that stands in two documents with a small change"
    assert kept_lines(make_docs([line, line + "s"])).count() == 1
    assert "posexplode" not in plans["links"]
