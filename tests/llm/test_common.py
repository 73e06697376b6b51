import random
import time

import pandas as pd

from vitalake.llm.common import connected_components, members_of_keys, stored, with_looked_up


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (300, 200), (200, 300)]
    random.Random(0).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 300: 200}
    assert found == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_key_meets_across_batches_and_pieces():
    rows = sorted([(1, 5), (2, 1), (2, 1), (3, 9)] + [(4, m) for m in range(23)] + [(4, 3), (5, 1), (5, 2)])
    batches = [pd.DataFrame(rows[i : i + 4], columns=["key", "member"]) for i in range(0, len(rows), 4)]
    met = set()
    for key, members in members_of_keys(batches, piece=5):
        assert len(members) <= 10
        met |= {(key, a, b) for a in members for b in members if a < b}
    assert met == {(4, a, b) for a in range(23) for b in range(a + 1, 23)} | {(5, 1, 2)}


def test_lookup_keeps_every_row_once(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else i % 3) for i in range(300)], "id long, ref long")
    entries = spark.createDataFrame([(1, "one"), (5, "unused")], "ref long, name string")
    found = {r["id"]: r["name"] for r in with_looked_up(rows, entries, "ref", "id").collect()}
    assert found == {i: "one" if i % 3 == 1 else None for i in range(300)}
    assert with_looked_up(rows, entries, "ref", "id").count() == 300


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffles(), spark.conf.get(setting)
    numbers = stored(spark.range(1000).repartition(4, "id"), "numbers")
    assert spark.conf.get(setting) == value
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffles() - before
    assert numbers.count() == 1000
