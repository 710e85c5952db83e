"""SCD Type 2 merge on small hand-made batches."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from comparing import spark_rows
from tidemark.operators.history import (add_history_columns, latest_per_key, row_fingerprint, scd2_upsert)
from tidemark.session import scratch_dir

SCHEMA = "employee_id bigint, name string, department string, salary bigint, eff_date date"
KEYS, ORDER, TRACKED = ["employee_id"], ["eff_date"], ["name", "department", "salary"]
L1, L2 = "2024-01-15 00:00:00", "2024-02-15 00:00:00"
OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
D = dt.date


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def batches(spark):
    b1 = batch(spark, [(1, "Ada", "Eng", 100, D(2024, 1, 1)), (2, "Bo", "Ops", 80, D(2024, 1, 1)),
                       (3, "Cy", None, 70, D(2024, 1, 1)), (4, "Di", "Eng", 90, D(2024, 1, 1)),
                       (5, "Ed", "Ops", 60, D(2024, 1, 10))])
    b2 = batch(spark, [(1, "Ada", "Eng", 100, D(2024, 2, 1)), (2, "Bo", "Ops", 85, D(2024, 2, 1)),
                       (2, "Bo", "Fin", 88, D(2024, 2, 5)), (3, "Cy", "Eng", 70, D(2024, 2, 1)),
                       (5, "Ed", "Ops", 55, D(2023, 12, 1)), (6, "Flo", "Fin", 75, D(2024, 2, 1))])
    return b1, b2


def merge(hist, b, ts, null_safe=True):
    out, _ = scd2_upsert(hist, b, KEYS, ORDER, ts, tracked=TRACKED, null_safe=null_safe, tie_break=TRACKED)
    return out


def t(s):
    return dt.datetime.fromisoformat(s)


def test_two_batches_give_the_expected_history(spark, batches):
    b1, b2 = batches
    h = merge(merge(None, b1, L1), b2, L2)
    expected = [
        (1, "Ada", "Eng", 100, D(2024, 1, 1), t(L1), OPEN, True),
        (2, "Bo", "Ops", 80, D(2024, 1, 1), t(L1), t(L2), False),
        (2, "Bo", "Fin", 88, D(2024, 2, 5), t(L2), OPEN, True),
        (3, "Cy", None, 70, D(2024, 1, 1), t(L1), t(L2), False),
        (3, "Cy", "Eng", 70, D(2024, 2, 1), t(L2), OPEN, True),
        (4, "Di", "Eng", 90, D(2024, 1, 1), t(L1), OPEN, True),
        (5, "Ed", "Ops", 60, D(2024, 1, 10), t(L1), t(L2), False),
        (5, "Ed", "Ops", 55, D(2023, 12, 1), t(L2), OPEN, True),
        (6, "Flo", "Fin", 75, D(2024, 2, 1), t(L2), OPEN, True),
    ]
    assert spark_rows(h) == sorted(expected, key=repr)


def test_hash_mode_hides_changes_behind_null(spark, batches):
    b1, b2 = batches
    h = merge(merge(None, b1, L1, False), b2, L2, False)
    assert h.count() == 8
    assert h.where("employee_id = 3").count() == 1


def test_replaying_a_batch_changes_nothing(spark, batches):
    b1, b2 = batches
    once = merge(merge(None, b1, L1), b2, L2)
    twice = merge(spark.createDataFrame(once.collect(), once.schema), b2, "2024-03-01 00:00:00")
    assert spark_rows(twice) == spark_rows(once)


def test_a_b_a_gives_three_versions(spark):
    a = batch(spark, [(7, "Gus", "Eng", 1, D(2024, 1, 1))])
    b = batch(spark, [(7, "Gus", "Ops", 1, D(2024, 1, 2))])
    h = merge(merge(merge(None, a, L1), b, L2), a, "2024-03-01 00:00:00")
    assert h.count() == 3
    assert h.where("is_current").count() == 1


def test_null_keys_are_set_aside_and_empty_batches_change_nothing(spark, batches):
    b1, _ = batches
    h = merge(None, b1.unionByName(batch(spark, [(None, "X", "Y", 1, D(2024, 1, 1))])), L1)
    assert h.where("employee_id IS NULL").count() == 0
    again = merge(h, batch(spark, []), L2)
    assert spark_rows(again) == spark_rows(h)


def test_empty_key_list_and_no_attributes_are_refused(spark, batches):
    b1, _ = batches
    with pytest.raises(ValueError):
        scd2_upsert(None, b1, [], ORDER, L1)
    with pytest.raises(ValueError):
        scd2_upsert(None, b1.select("employee_id"), KEYS, [], L1)


def test_composite_keys(spark):
    schema = "a bigint, b string, v string, d date"
    b1 = spark.createDataFrame([(1, "x", "p", D(2024, 1, 1)), (1, "y", "p", D(2024, 1, 1))], schema)
    b2 = spark.createDataFrame([(1, "x", "q", D(2024, 1, 2)), (1, "y", "p", D(2024, 1, 2))], schema)
    h1, _ = scd2_upsert(None, b1, ["a", "b"], ["d"], L1, tracked=["v"])
    h2, _ = scd2_upsert(h1, b2, ["a", "b"], ["d"], L2, tracked=["v"])
    assert h2.count() == 3
    assert h2.where("is_current").count() == 2


def test_legacy_rows_are_opened_and_missing_columns_added(spark):
    rows = spark.createDataFrame([(1, "A", None, None, None)],
                                 "employee_id bigint, name string, valid_from timestamp_ntz, "
                                 "valid_to timestamp_ntz, is_current boolean")
    got = add_history_columns(rows).collect()[0]
    assert got.is_current is True and got.valid_to == OPEN and got.valid_from is None
    bare = add_history_columns(spark.createDataFrame([(1, "A")], "employee_id bigint, name string"))
    assert bare.columns[-3:] == ["valid_from", "valid_to", "is_current"]


def test_newest_record_per_key_ignores_order_and_ties_break_on_text(spark):
    rows = [(1, "b", "x", 1, D(2024, 1, 1)), (1, "a", "x", 1, D(2024, 1, 1)), (1, "z", "x", 1, None),
            (2, None, "x", 1, D(2024, 1, 1)), (2, "", "x", 1, D(2024, 1, 1))]
    for order in (rows, rows[::-1]):
        got = latest_per_key(batch(spark, order).repartition(3), KEYS, ORDER, TRACKED)
        assert {r.employee_id: r.name for r in got.collect()} == {1: "b", 2: ""}


def test_fingerprint_law(spark):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 1), ("A", None, 1)],
                               "name string, department string, salary bigint")
    fp = [r.fingerprint for r in row_fingerprint(df, TRACKED).collect()]
    assert fp[0] == fp[2] and len({fp[0], fp[1], fp[3]}) == 3
    assert all(len(f) == 32 for f in fp)


def test_a_large_merge_moves_history_and_batch_once(spark):
    history = spark.range(20).selectExpr("id AS k", "id % 3 AS v", "timestamp_ntz'2024-01-01' AS valid_from", "timestamp_ntz'9999-12-31 23:59:59' AS valid_to",
                                         "true AS is_current")
    batch = spark.range(10, 30).selectExpr("id AS k", "id % 2 AS v", "cast(id * 0 + 2025 AS string) || '-01-01 00:00:00' AS __load_ts")
    files = [scratch_dir(spark, name) for name in ("history", "batch")]
    for df, folder in zip((history, batch), files, strict=True):
        df.write.parquet(folder)
    history, batch = (spark.read.parquet(folder) for folder in files)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        merged, _ = scd2_upsert(history, batch, ["k"], [], F.col("__load_ts"), latest_ready=True)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        # history, batch, and the keys that stay as they are
        assert sum("- Exchange hashpartitioning" in line for line in plan.split("\n")) == 3, plan
        equal = sum(i % 3 == i % 2 for i in range(10, 20))
        assert merged.where("is_current").count() == 30 and merged.where("not is_current").count() == 10 - equal
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
