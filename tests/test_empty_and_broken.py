"""Tables without rows, files with only a header, and broken bytes. All records are made up."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import profile as PR
from tidemark.operators.history import add_history_columns
from tidemark.plans.payroll_reports import infer_numeric_types, infer_temporal_types
from tidemark.sources import payroll as P

RECORDS = "file_id bigint, line_no int, raw binary"


def records(spark, files):
    return spark.createDataFrame([(f, i + 1, bytearray(line)) for f, lines in files.items() for i, line in enumerate(lines)], RECORDS)


def test_every_column_of_an_empty_table_has_a_row(spark):
    empty = spark.createDataFrame([], "id bigint, name string, share double")
    for summary in (PR.numeric_summary, PR.approx_numeric_summary):
        assert sorted(map(tuple, summary(empty).collect())) == [("id", 0, *[None] * 7), ("share", 0, *[None] * 7)]
    assert sorted(map(tuple, PR.approx_distinct_counts(empty).collect())) == [("id", 1, 0), ("name", 2, 0), ("share", 3, 0)]


def test_each_invalid_byte_becomes_a_question_mark(spark):
    files = records(spark, {1: [b"pay_id,note", b"1,a\xe2\x82b", b"2,ok \xc3\xa9"]})
    loaded = P.apply_schema(files, [("pay_id", "bigint"), ("note", "string")]).orderBy("pay_id").collect()
    assert [r.note for r in loaded] == ["a??b", "ok é"]


def test_missing_valid_to_is_filled_for_open_rows(spark):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
    rows = spark.createDataFrame([(1, start, True), (2, start, None), (3, start, False)], "id bigint, valid_from timestamp_ntz, is_current boolean")
    got = {r.id: (r.valid_to, r.is_current) for r in add_history_columns(rows).collect()}
    assert got == {1: (end, True), 2: (end, True), 3: (None, False)}
