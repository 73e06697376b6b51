import datetime as dt
import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from vitalake.sources import (
    infer_schema,
    read_dataset,
    read_delimited,
    read_headerless,
    read_partition,
    read_snapshot,
    write_dataset,
    write_routed,
    write_snapshot,
)
from vitalake.sources.readers import MissingDatasetError


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scan_infers_types_and_keeps_quoted_commas(spark, workdir):
    _write(f"{workdir}/in/a.csv", 'id,name,value\n1,"Deaths, age >1 month",2.5\n2, padded ,\n')
    df = read_delimited(spark, f"{workdir}/in")
    assert df.schema.simpleString() == "struct<id:int,name:string,value:double>"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "Deaths, age >1 month", 2.5), (2, " padded ", None)]


def test_tsv_scan_named_csv(spark, workdir):
    # A tab-delimited file with a .csv name: the delimiter is given, not guessed.
    _write(f"{workdir}/in/marketing_campaign.csv", "ID\tEducation\tIncome\n1\tPhD\t58138\n2\tMaster, MBA\t\n")
    df = read_delimited(spark, f"{workdir}/in/marketing_campaign.csv", sep="\t")
    assert df.columns == ["ID", "Education", "Income"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "PhD", 58138), (2, "Master, MBA", None)]


def test_infer_schema_reports_positions(spark, workdir):
    _write(f"{workdir}/in/x.csv", "index,GHO (DISPLAY),Numeric\n0,#indicator,#value\n1,A,98.5\n")
    got = [tuple(r) for r in infer_schema(spark, f"{workdir}/in").orderBy("position").collect()]
    assert got == [(1, "index", "int"), (2, "GHO (DISPLAY)", "string"), (3, "Numeric", "string")]


def test_partitioned_overwrite_drops_stale_keys_and_escapes_names(spark, workdir):
    path = f"{workdir}/silver"
    df = spark.createDataFrame([("a b (%)", 1), ("x/y:z", 2), ("b", 3)], "OBSERVATION string, v int")
    write_dataset(df, path, partition_by=["OBSERVATION"])
    assert sorted(r[0] for r in read_dataset(spark, path).select("OBSERVATION").collect()) == ["a b (%)", "b", "x/y:z"]
    write_dataset(df.where(F.col("OBSERVATION") != "b"), path, partition_by=["OBSERVATION"])
    assert sorted(r[0] for r in read_dataset(spark, path).select("OBSERVATION").collect()) == ["a b (%)", "x/y:z"]
    assert [tuple(r) for r in read_partition(spark, path, "OBSERVATION", "x/y:z").collect()] == [(2,)]
    with pytest.raises(MissingDatasetError, match="OBSERVATION=b"):
        read_partition(spark, path, "OBSERVATION", "b")


def test_overwrite_is_repeatable_and_append_doubles(spark, workdir):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    write_dataset(df, f"{workdir}/o")
    write_dataset(df, f"{workdir}/o")
    assert read_dataset(spark, f"{workdir}/o").count() == 2
    write_dataset(df, f"{workdir}/p", mode="append")
    write_dataset(df, f"{workdir}/p", mode="append")
    assert read_dataset(spark, f"{workdir}/p").count() == 4


def test_headerless_csv_round_trip(spark, workdir):
    df = spark.createDataFrame([("a b (%)", " u ", ""), ("x/y:z", 'say "hi", ok', "é")], "OBSERVATION string, u string, w string")
    df.write.partitionBy("OBSERVATION").csv(f"{workdir}/wide")
    back = read_headerless(spark, f"{workdir}/wide")
    assert back.columns == ["_c0", "_c1", "OBSERVATION"]
    assert sorted(tuple(r) for r in back.collect()) == [("say \"hi\", ok", "é", "x/y:z"), ("u", None, "a b (%)")]


def test_snapshots_touch_only_their_date(spark, workdir):
    ds = f"{workdir}/bronze/marketing_campaign"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    a = spark.createDataFrame([(1,), (2,)], "v int")
    write_snapshot(a, ds, d1)
    write_snapshot(a, ds, d2)
    write_snapshot(a.limit(1), ds, d1)
    assert read_snapshot(spark, ds, d1).count() == 1
    assert read_snapshot(spark, ds, d2).count() == 2
    assert read_snapshot(spark, ds, d1).columns == ["v"]
    write_snapshot(a, ds, d2, mode="append")
    assert read_snapshot(spark, ds, d2).count() == 4
    with pytest.raises(MissingDatasetError):
        read_snapshot(spark, ds, dt.date(2024, 1, 3))


def test_routed_rows_are_written_without_sorting_them_by_folder(spark, workdir):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    open_files = F.udf(lambda _: TaskContext.get().getLocalProperty(name))
    rows = spark.range(20).select("id", F.when(F.col("id") % 3 == 0, "valid").otherwise("bad").alias("status"), open_files("id").alias("open"))
    written = write_routed(rows, f"{workdir}/checked").collect()
    assert sorted((r["id"], r["dataset"]) for r in written) == [(i, "quarantine" if i % 3 else "clean") for i in range(20)]
    assert {r["open"] for r in written} == {"2"}  # both folders at once; with fewer, Spark sorts all rows of a task
    assert spark.conf.get(name) == before
