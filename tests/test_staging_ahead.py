"""Batches that are staged before earlier ones are merged. All rows are made up."""

from __future__ import annotations

from comparing import spark_rows
from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.loads import begin_incremental_load, full_load, incremental_load
from tidemark.plans.tables import write_text_once
from tidemark.settings import LoadSettings

STAFF = LoadSettings(table_name="staff", business_keys=["id"], order_by=[])
BATCHES = [[(1, "a"), (2, "b")], [(1, "c"), (None, "x")], [(1, "a"), (3, "d ")]]


def test_staged_batches_merge_as_loads_one_by_one(spark):
    batches = [(spark.createDataFrame(rows, "id bigint, name string"), f"2024-0{n}-01 00:00:00") for n, rows in enumerate(BATCHES, 1)]
    one_by_one, ahead = new_warehouse(spark), new_warehouse(spark)
    for wh in (one_by_one, ahead):
        full_load(wh, STAFF, *batches[0])
    expected = [incremental_load(one_by_one, STAFF, *b) for b in batches[1:]]
    merges = [begin_incremental_load(ahead, STAFF, *b) for b in batches[1:]]
    assert ahead.read(STAFF.target_db, "staff").count() == 2  # nothing is merged yet
    results = [merge() for merge in merges]
    counts = [(r.rows_read, r.null_keys, r.versions_closed, r.versions_opened, r.current_rows) for r in results]
    assert counts == [(r.rows_read, r.null_keys, r.versions_closed, r.versions_opened, r.current_rows) for r in expected] == [(2, 1, 1, 1, 2), (2, 0, 1, 2, 3)]
    for db in (STAFF.staging_db, STAFF.target_db):
        assert spark_rows(ahead.read(db, "staff")) == spark_rows(one_by_one.read(db, "staff"))
