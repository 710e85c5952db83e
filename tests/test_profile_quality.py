"""Profiling, checks and keys on a small table, compared with values worked out by hand and with pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tidemark.operators import keys as K
from tidemark.operators import profile as PR
from tidemark.operators import quality as Q

ROWS = [(1, "Ada", "AU", 10.0, None), (2, "Bo", "AU", 20.0, "x"), (3, "Cy", "AU", None, None),
        (4, "Di", "AU", 40.0, None), (4, "Di", "AU", 40.0, None)]
SCHEMA = "id bigint, name string, country string, score double, note string"


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_col(rows, field):
    return {r.column_name: getattr(r, field) for r in rows}


def test_missing_and_distinct(df):
    p = PR.profile(df).collect()
    assert by_col(p, "missing_ratio") == {"id": 0.0, "name": 0.0, "country": 0.0, "score": 0.2, "note": 0.8}
    assert by_col(p, "distinct_count") == {"id": 4, "name": 4, "country": 1, "score": 3, "note": 1}
    assert {r.row_count for r in p} == {5} and {r.column_count for r in p} == {5}


def test_numeric_summary_matches_pandas(df):
    got = {r.column_name: r for r in PR.numeric_summary(df).collect()}
    pdf = pd.DataFrame(ROWS, columns=["id", "name", "country", "score", "note"])
    for c in ("id", "score"):
        d = pdf[c].describe()
        r = got[c]
        assert r["count"] == d["count"]
        for mine, theirs in ((r.mean, d["mean"]), (r.std, d["std"]), (r.min, d["min"]), (r.q25, d["25%"]),
                             (r.q50, d["50%"]), (r.q75, d["75%"]), (r.max, d["max"])):
            assert math.isclose(mine, theirs, rel_tol=1e-9)
    assert (got["score"].q25, got["score"].q50, got["score"].q75) == (17.5, 30.0, 40.0)


def test_approximate_summary_stays_within_rank_error(spark):
    df = spark.range(1, 10001).selectExpr("id", "cast(id * 3 as double) AS x")
    exact = {r.column_name: r for r in PR.numeric_summary(df).collect()}
    approx = {r.column_name: r for r in PR.approx_numeric_summary(df).collect()}
    for c in ("id", "x"):
        for q in ("q25", "q50", "q75"):
            step = 3 if c == "x" else 1
            assert abs(getattr(exact[c], q) - getattr(approx[c], q)) <= 0.01 * 10000 * step


def test_checks(df):
    nn = {r.column_name: r for r in Q.check_not_null(df).collect()}
    assert nn["score"].observed == 1 and not nn["score"].passed and nn["id"].passed
    un = {r.column_name: r for r in Q.check_unique(df).collect()}
    assert un["id"].observed == 1 and not un["id"].passed
    assert un["note"].observed == 5 - 1 - 1
    const = {r.column_name: r.passed for r in Q.check_constant(df).collect()}
    assert const == {"id": True, "name": True, "country": False, "score": True, "note": False}
    miss = {r.column_name: r.passed for r in Q.check_missing(df, 0.3).collect()}
    assert miss["note"] is False and miss["score"] is True
    dup = Q.check_duplicate_rows(df).collect()[0]
    assert dup.observed == 1 and dup.passed is False and dup.column_name is None


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(None,), (None,), (None,)] + [(1,)] * 7, "v bigint")
    assert Q.check_missing(df, 0.3).collect()[0].passed is True


def test_empty_input_passes(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert all(r.passed for r in Q.quality_report(df).collect())
    assert {r.missing_ratio for r in PR.missing_ratio(df).collect()} == {None}
    assert K.candidate_keys(df).count() == 0


def test_dedup_and_keys(df):
    st = K.dedup_stats(df).collect()[0]
    assert (st.cleaned_rows, st.duplicates_removed) == (4, 1)
    assert {r.column_name for r in K.candidate_keys(df).collect()} == {"id", "name"}
    pk = K.primary_key(df).collect()[0]
    assert pk.key_columns == ["id", "name"] and pk.violating_rows == 0


def test_suggested_rules(df):
    rules = {(r.column_name, r.rule) for r in Q.suggest_rules(df).collect()}
    assert ("id", "not_null") in rules and ("score", "not_null") not in rules
    assert not any(rule == "unique" for _, rule in rules)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert PR.missing_ratio(df).collect()[0].missing_ratio == 0.5


def test_range_ranked_quartiles_equal_pandas(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = [(i % 7, float((i * 37) % 101)) for i in range(500)] + [(None, None)]
    df = spark.createDataFrame(data, "a bigint, b double").repartition(5)
    got = {r.column_name: r for r in PR.numeric_summary(df).collect()}
    pdf = pd.DataFrame(data, columns=["a", "b"])
    for c in ("a", "b"):
        d = pdf[c].describe()
        for q, k in (("q25", "25%"), ("q50", "50%"), ("q75", "75%")):
            assert math.isclose(getattr(got[c], q), d[k], rel_tol=1e-12)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
