"""Reports without check SQL: tolerance checks against exact answers and brute force."""

import math
import os
import re
import unicodedata

import pytest

from tests.compare import duck_connection
from vitalake.plans import donations as d
from vitalake.plans import indicator as i
from vitalake.plans import marketing as m
from vitalake.plans import sql_text as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _check_quantiles(got_rows, key, cols, probs, values_by_key):
    assert {r[key] for r in got_rows} == set(values_by_key)
    for r in got_rows:
        values = sorted(values_by_key[r[key]])
        n = len(values)
        assert r["n"] == n
        for col, p in zip(cols, probs):
            exact_rank = math.ceil(p * n)
            ranks = [k + 1 for k, v in enumerate(values) if v == r[col]]
            assert ranks, f"{col} of {r[key]} is not one of its values"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def _values(con, sql):
    out = {}
    for k, v in con.execute(sql).fetchall():
        out.setdefault(k, []).append(v)
    return out


def test_indicator_value_percentiles(spark, tables):
    con = duck_connection(tables)
    vals = _values(
        con,
        f"SELECT {q.slug('indicator_display')}, {q.number('numeric')} FROM indicator_feed "
        f"WHERE row_index > 0 AND indicator_display IS NOT NULL AND {q.number('numeric')} IS NOT NULL",
    )
    rows = [r.asDict() for r in i.value_percentiles(spark, tables).collect()]
    _check_quantiles(rows, "observation", ["p10", "p50", "p90"], [0.1, 0.5, 0.9], vals)


def test_hemoglobin_percentiles(spark, tables):
    con = duck_connection(tables)
    vals = _values(con, f"SELECT donation_type, hemoglobin_g_dl FROM ({d.DEDUP_SQL}) x WHERE hemoglobin_g_dl IS NOT NULL")
    rows = [r.asDict() for r in d.hemoglobin_percentiles(spark, tables).collect()]
    _check_quantiles(rows, "donation_type", ["p05", "p50", "p95"], [0.05, 0.5, 0.95], vals)


def test_income_percentiles(spark, tables):
    con = duck_connection(tables)
    vals = _values(con, f"SELECT upper(trim(education)), income FROM ({m.CURRENT_SQL}) c WHERE income IS NOT NULL")
    rows = [r.asDict() for r in m.income_percentiles(spark, tables).collect()]
    _check_quantiles(rows, "education", ["p25", "p50", "p75"], [0.25, 0.5, 0.75], vals)


def _close(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_distinct_donors_approx(spark, tables):
    con = duck_connection(tables)
    exact = {
        (f, mo): n
        for f, mo, n in con.execute(
            "SELECT facility_id, CAST(date_trunc('month', donated_at) AS DATE), count(DISTINCT donor_id) "
            "FROM donations WHERE donor_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["facility_id"], r["month"]): r["donors_approx"] for r in d.distinct_donors_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


def test_indicator_distinct_keys_approx(spark, tables):
    con = duck_connection(tables)
    keyed = (
        f"SELECT {q.slug('indicator_display')} AS o, {q.country('country_display')} AS c, "
        f"{q.to_int('year_display')} AS y, {q.sex('sex_display')} AS s FROM indicator_feed WHERE row_index > 0"
    )
    exact = {
        o: (nc, nk)
        for o, nc, nk in con.execute(
            f"SELECT o, count(DISTINCT c), count(DISTINCT (c, y, coalesce(s, chr(0)))) FROM ({keyed}) k "
            "WHERE o IS NOT NULL AND c IS NOT NULL AND y IS NOT NULL GROUP BY o"
        ).fetchall()
    }
    got = {r["observation"]: (r["countries_approx"], r["keys_approx"]) for r in i.distinct_keys(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[o][0], exact[o][0]) and _close(got[o][1], exact[o][1]) for o in exact)


def test_preview_of_a_donation_file(spark, tables, workdir):
    table = spark.read.parquet(f"{tables}/donations.parquet")
    writer = table.write.option("header", True).option("nullValue", "\\N").option("escape", '"')
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("ignoreTrailingWhiteSpace", False).csv(f"{workdir}/in")
    found = d.preview_file(spark, f"{workdir}/in")
    assert found.dtypes == table.dtypes and found.count() == 20
    assert found.exceptAll(table).count() == 0


def _normal(label):
    text = unicodedata.normalize("NFKC", label)
    text = text.replace("–", "-").replace("—", "-").replace("−", "-")
    return re.sub(r"\s+", " ", text).strip(" ").lower()


def test_label_variant_groups_match_brute_force(spark, tables):
    con = duck_connection(tables)
    counts = dict(
        con.execute(
            "SELECT indicator_display, count(*) FROM indicator_feed "
            "WHERE row_index > 0 AND indicator_display IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    groups = {}
    for label, n in counts.items():
        groups.setdefault(_normal(label), []).append((label, n))
    want = {}
    for norm, members in groups.items():
        canonical = sorted(members, key=lambda x: (-x[1], x[0].encode("utf-8")))[0][0]
        for label, n in members:
            want[label] = (norm, n, canonical)
    got = {r["label"]: (r["norm_label"], r["lines"], r["canonical"]) for r in i.label_variants(spark, tables).collect()}
    assert got == want
