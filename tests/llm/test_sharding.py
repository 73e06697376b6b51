import random
import zlib
from collections import defaultdict

from vitalake.llm.sharding import best_fit_decreasing, near_equal_shards, shard_documents


def test_packing_equals_item_by_item():
    draw = random.Random(6)
    for _ in range(200):
        counts = defaultdict(int)
        for _ in range(draw.randint(1, 40)):
            counts[draw.randint(1, 50)] += 1
        sizes, capacity = sorted(counts.items(), reverse=True), draw.randint(50, 120)
        rooms, expected = [], []
        for size in [s for s, n in sizes for _ in range(n)]:
            fits = [(room, k) for k, room in enumerate(rooms) if room >= size]
            k = min(fits)[1] if fits else len(rooms)
            if not fits:
                rooms.append(capacity)
            rooms[k] -= size
            expected.append((size, k))
        runs = best_fit_decreasing(sizes, capacity)
        assert [(s, k) for s, n, k in runs for _ in range(n)] == expected


def test_large_group_gets_its_own_shard():
    runs = near_equal_shards([(1000, 1), (10, 60)], 4)
    loads = defaultdict(int)
    for size, n, shard in runs:
        loads[shard] += size * n
    assert sorted(loads.values()) == [200, 200, 200, 1000]
    assert near_equal_shards([], 4) == []


def test_documents(spark, make_docs):
    draw = random.Random(7)
    texts = [None, "", "é" * 10] + ["".join(draw.choices("abc d", k=draw.randint(1, 400))) for _ in range(800)]
    texts += texts[10:60] * 2
    rows = shard_documents(make_docs(texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[raw].add(r["shard"])
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.1 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shard_documents(make_docs([])).count() == 0
