"""Cleaned CSV round trip, history invariants and the overlap sweep."""

from __future__ import annotations

import datetime as dt
import os

from comparing import spark_rows
from tidemark.session import scratch_dir
from tidemark.sources.files import current_cleaned, read_cleaned, replace_cleaned, write_cleaned

T = dt.datetime


def test_cleaned_csv_round_trip(spark):
    # made-up values with the characters CSV must protect
    rows = [(1, "Ada ", " lead", 5, dt.date(2024, 1, 1)), (2, 'say "hi", ok', "a\nb", None, None),
            (3, "Zoë", None, 7, dt.date(2024, 2, 29)), (3, "Zoë", None, 7, dt.date(2024, 2, 29))]
    schema = "employee_id bigint, name string, department string, salary bigint, eff_date date"
    df = spark.createDataFrame(rows, schema).dropDuplicates()
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cleaned-roundtrip")
    back = read_cleaned(spark, write_cleaned(df, folder), schema)
    assert spark_rows(back) == spark_rows(df)


def test_a_new_cleaned_copy_replaces_the_last_one(spark):
    zone = scratch_dir(spark, "cleaned")
    assert current_cleaned(spark, zone) is None
    for value in (1, 2):
        folder = replace_cleaned(spark.createDataFrame([(value,)], "a bigint"), zone)
        assert current_cleaned(spark, zone) == folder
        assert [r.a for r in read_cleaned(spark, folder, "a bigint").collect()] == [value]
    os.makedirs(f"{zone}/copy=000003")  # a copy whose writing was stopped
    assert current_cleaned(spark, zone) == folder
