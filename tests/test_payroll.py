"""CSV record parsing, header names, cleaning, typing and inference of payroll files."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import os

import pytest

from comparing import data_root
from tidemark.functions.names import normalize_names
from tidemark.functions.text import MISSING_TOKENS
from tidemark.sources import payroll as P

RECORDS = "file_id bigint, line_no int, raw binary"


def recs(spark, lines, file_id=1):
    return spark.createDataFrame([(file_id, i + 1, bytearray(b)) for i, b in enumerate(lines)], RECORDS)


def test_header_names():
    assert normalize_names(["Employee ID", "employee-id", "Salary ($)", "ratio", "big", "hireDate", "Last.Seen",
                            "2nd date", "Active?", "empty", "", "Pay ID", "payId", "PAY_ID"]) == [
        "employee_id", "employee_id_2", "salary", "ratio", "big", "hire_date", "last_seen", "col_2nd_date",
        "active", "empty", "col_11", "pay_id", "pay_id_2", "pay_id_3"]


def test_header_names_in_spark_equal_python(spark):
    headers = [b"Pay ID,payId,Amount ($),Notes / Comments,employee-id,Employee ID, Note ,,9lives\r"]
    got = [r.column_name for r in P.normalized_header(recs(spark, headers)).orderBy("position").collect()]
    fields = next(csv.reader(io.StringIO(headers[0].decode().rstrip("\r"))))
    assert got == normalize_names(fields)


def test_dirty_fields(spark):
    # made-up CSV text for the test: quoting, blanks, a bad byte and a missing-value token
    lines = [b"k,v", b"1,", b'2,""', b'3,"  "', b'4," x "', b"5,a\xffb", b'6,"say ""hi"", ok"', b"7,NA",
             b'8,"line one\nline two"\r']
    staged = {r.line_no: r.v for r in P.typed_records(recs(spark, lines), [("k", "bigint"), ("v", "string")])
              .collect()}
    assert staged == {2: None, 3: None, 4: None, 5: " x", 6: "a?b", 7: 'say "hi", ok', 8: "NA", 9: "line one\nline two"}
    scanned = {r.line_no: r.v for r in P.bound_records(recs(spark, lines), None).selectExpr(
        "line_no", "values['v'] AS v").collect()}
    assert scanned[6] == "a�b" and scanned[8] == "NA"


def test_short_records_and_bad_values_are_quarantined(spark):
    # made-up records: a short one, a bad key and a 30 February
    lines = [b"pay_id,pay_date", b"1,2024-01-01", b"2", b"x3,2024-01-02", b"4,2024-02-30", b"5,03-04-2024"]
    q = {r.line_no: (r.reason, r.bad_columns) for r in
         P.quarantine_bad_records(recs(spark, lines), [("pay_id", "bigint"), ("pay_date", "date")]).collect()}
    assert q == {3: ("field_count", []), 4: ("bad_value", ["pay_id"]), 5: ("bad_value", ["pay_date"])}
    typed = {r.line_no: r.pay_date for r in P.apply_schema(recs(spark, lines),
                                                           [("pay_id", "bigint"), ("pay_date", "date")]).collect()}
    assert typed[6] == dt.date(2024, 4, 3)


def _python_fields(raw: bytes) -> list[str]:
    text = raw.decode("utf-8", errors="replace")
    if text.endswith("\r"):
        text = text[:-1]
    return next(csv.reader(io.StringIO(text), strict=False)) if text else [""]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_matches_python_csv_reader(spark, folder):
    import pyarrow.parquet as pq

    path = os.path.join(data_root(), folder, "payroll_csv.parquet")
    table = pq.read_table(path).to_pandas()
    headers = {r.file_id: normalize_names(_python_fields(r.raw)) for r in table.itertuples() if r.line_no == 1}
    expected = {}
    for r in table.itertuples():
        if r.line_no == 1:
            continue
        names = headers[r.file_id]
        fields = _python_fields(r.raw)
        rec = dict(zip(names, fields + [None] * (len(names) - len(fields))))
        expected[(r.file_id, r.line_no)] = tuple(
            None if rec.get(c) in (None, "", *MISSING_TOKENS) else rec.get(c) for c in P.SCAN_COLUMNS)
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in P.scan_csv(spark.read.parquet(path)).collect()}
    assert got == expected


def test_decimal_values_are_never_rounded(spark):
    lines = [b"amount", b"1.2345", b"-7.5", b"12"]
    t = {r.line_no: r.amount for r in P.apply_schema(recs(spark, lines), [("amount", "decimal(38,3)")]).collect()}
    assert t == {2: None, 3: decimal.Decimal("-7.500"), 4: decimal.Decimal("12.000")}


def test_dataframe_cleaning_operators(spark):
    from tidemark.operators.clean import apply_schema, clean_strings, normalize_columns

    # made-up text table with a messy header
    df = spark.createDataFrame([(" 12", "2024-01-31", "x  ", "NA"), ("7", "31-01-2024", "", "1.5")],
                               "`Pay ID` string, `payDate` string, `Note ` string, `Amount ($)` string")
    norm = normalize_columns(df)
    assert norm.columns == ["pay_id", "pay_date", "note", "amount"]
    cleaned = clean_strings(norm).collect()
    assert cleaned[0].note == "x" and cleaned[1].note is None and cleaned[0].pay_id == " 12"
    typed = apply_schema(norm, [("pay_id", "bigint"), ("pay_date", "date"), ("amount", "decimal(38,3)"),
                                ("note", "string"), ("approved", "boolean")]).collect()
    assert typed[0].pay_id is None and typed[0].bad_columns == ["pay_id"]
    assert typed[1].pay_date == dt.date(2024, 1, 31) and typed[1].amount == decimal.Decimal("1.500")
    assert typed[0].amount is None and typed[0].approved is None
