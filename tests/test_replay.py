"""The set-based replay equals merging the same batches one after another."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparing import data_root, spark_rows
from tidemark.operators.history import scd2_upsert
from tidemark.plans.employee_history import opened_history
from tidemark.plans.employee_reports import FEED_COLUMNS, table_settings
from tidemark.plans.employee_replay import employee_batches, replay_employee_files


def sequential(spark, folder, initial):
    s = table_settings(spark, folder, "employees")
    tracked = s.tracked_columns(FEED_COLUMNS)
    batches = employee_batches(spark, folder).cache()
    order = [(r.file_id, r.load_ts) for r in
             batches.select("file_id", "load_ts").distinct().orderBy("load_ts", "file_id").collect()]
    hist = initial
    for fid, ts in order:
        batch = batches.where(F.col("file_id") == fid).select(*FEED_COLUMNS)
        hist, _ = scd2_upsert(hist, batch, s.business_keys, s.order_by, str(ts), tracked=tracked,
                              tie_break=tracked)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("from_stored", [False, True])
def test_replay_equals_sequential_merges(spark, folder, from_stored):
    path = os.path.join(data_root(), folder)
    s = table_settings(spark, path, "employees")
    initial = opened_history(spark, path, s) if from_stored else None
    expected = sequential(spark, path, initial)
    got = replay_employee_files(spark, path, initial, s).history
    assert spark_rows(got) == spark_rows(expected)
