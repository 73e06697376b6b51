import random

import numpy as np
import xxhash

from vitalake.llm.simhash import fingerprint, golay_keys, keep_one_per_group, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ["", " \n", "One", "one two", "A b\tC\n d É e", "x y z " * 30, "a b c d"]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert fingerprint(None) == 0


def test_prints_within_two_bits_share_a_key():
    draw = random.Random(1)
    for _ in range(3000):
        one = draw.getrandbits(64)
        other = one
        for bit in draw.sample(range(64), draw.randint(0, 2)):
            other ^= 1 << bit
        keys, owner = golay_keys(np.array([one, other], "uint64"))
        assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_groups_equal_brute_force(spark, make_docs):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    base = [[draw.choice(words) for _ in range(120)] for _ in range(12)]
    texts = [None, "", " \t", "short", "short"]
    for text in base:
        for _ in range(6):
            copy = list(text)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    expected = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            expected[i] = min(expected[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
    rows = near_duplicates(make_docs(texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == expected
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    kept = keep_one_per_group(make_docs(texts))
    assert kept.columns == make_docs([]).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def test_one_row_stays_without_or_with_repeated_doc_id(make_docs):
    docs = make_docs([(None, "one text"), (3, "one text"), (3, "one text"), (None, "other words"), (None, "other words")])
    kept = [(r["doc_id"], r["text"]) for r in keep_one_per_group(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(3, "one text"), (None, "other words")]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
