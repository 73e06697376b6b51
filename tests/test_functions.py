import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalake.functions import blood_group_norm, label_slug, normal_label, parse_number, rhesus_norm, to_int

SLUG_CASES = [
    ("BCG immunization coverage among 1-year-olds (%)", "BCG_immunization_coverage_among_1_year_olds_"),
    ("a - b", "a_b"),
    ("a ( ) b", "a_b"),
    ("a(b)c", "abc"),
    ("a__b", "a_b"),
    ("a\tb", "a_b"),
    ("a\x0bb", "a_b"),
    (" x ", "_x_"),
    (">=5, x/y", "=5,_x/y"),
    ("a\xa0b", "a\xa0b"),
    ("a–b", "a–b"),
    ("(%)", ""),
    (None, None),
]


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_label_slug_rule(spark):
    got = _one(spark, [c[0] for c in SLUG_CASES], label_slug)
    assert got == [c[1] for c in SLUG_CASES]


def test_gold_partition_names_are_slugs(spark):
    labels = [
        "Hepatitis B (HepB3) immunization coverage among 1-year-olds (%)",
        "Diphtheria tetanus toxoid and pertussis (DTP3) immunization coverage among 1-year-olds (%)",
    ]
    assert _one(spark, labels, label_slug) == [
        "Hepatitis_B_HepB3_immunization_coverage_among_1_year_olds_",
        "Diphtheria_tetanus_toxoid_and_pertussis_DTP3_immunization_coverage_among_1_year_olds_",
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t-_()<>%ab1\xa0–", max_size=12), min_size=1, max_size=8))
def test_slug_is_idempotent_and_has_no_double_underscore(spark, labels):
    once = _one(spark, labels, label_slug)
    twice = _one(spark, once, label_slug)
    assert once == twice
    assert all("__" not in s for s in once)
    assert all(not any(ch in s for ch in "()<>% \t-") for s in once)


INT_CASES = [
    ("98.7", 98),
    ("-1.9", -1),
    (" 42 ", 42),
    ("1e3", 1000),
    ("abc", None),
    ("1,000", None),
    ("NaN", None),
    ("Infinity", None),
    ("1d", None),
    ("3000000000", None),
    ("2147483647.9", 2147483647),
    ("-2147483648.5", -2147483648),
    ("2012.0", 2012),
    ("", None),
    ("<0.1", None),
    ("-", None),
    (".5", 0),
    (None, None),
]


def test_to_int_truncates_and_never_raises(spark):
    got = _one(spark, [c[0] for c in INT_CASES], to_int)
    assert got == [c[1] for c in INT_CASES]


def test_to_int_under_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        assert _one(spark, ["junk", "7.9", "1e400"], to_int) == [None, 7, None]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _one(spark, ["junk", "7.9", "1e400"], to_int) == [None, 7, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_parse_number_keeps_decimals(spark):
    got = _one(spark, ["98.7", " -0.25 ", "1e400", "12a"], parse_number)
    assert got[0] == pytest.approx(98.7) and got[1] == pytest.approx(-0.25)
    assert got[2] is None and got[3] is None


def test_normal_label(spark):
    # Spelling variants of one made-up label.
    values = ["  BCG\xa0coverage – 1-year ", "bcg coverage - 1-year", "BCG  COVERAGE − 1-year", None]
    got = _one(spark, values, normal_label)
    assert got[:3] == ["bcg coverage - 1-year"] * 3 and got[3] is None


def test_blood_normalisers(spark):
    assert _one(spark, [" ab ", "o", "AB+", None, "B"], blood_group_norm) == ["AB", "O", None, None, "B"]
    assert _one(spark, ["+", " POS", "neg ", "-", "x", None], rhesus_norm) == ["+", "+", "-", "-", None, None]
