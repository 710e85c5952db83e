"""Reports over small tables whose results are worked out by hand. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import employee_replay as ER
from tidemark.plans import payroll_reports as PR
from tidemark.plans.employee_loads import payroll_provision_tables
from tidemark.session import scratch_dir

FULL = b"Pay ID,Employee ID,Badge No,Amount ($),FX Rate,Pay Date,Processed At,Approved?,Note"
FILES = {
    # a repeated record, a pay id held twice, one missing
    1: [FULL, b'1,10,007,1.50,1e0,2024-01-31,2024-02-01 08:00:00,true,"a, b"', b'1,10,007,1.50,1e0,2024-01-31,2024-02-01 08:00:00,true,"a, b"',
        b"2,11,008,2.255,2.5,31-01-2024,2024-02-01,FALSE,NA", b",12,009,3,1,2024-01-31,2024-02-01 08:00:00,,x"],
    # changes pay id 2, adds 3; columns in another order
    2: [b"note,payId,employee_id,badge_no,amount,fx_rate,pay_date,processed_at,approved", b"NA,1,10,007,1.5,1,2024-01-31,2024-03-01 08:00:00,true",
        b"NA,2,11,008,9,2.5,2024-01-31,2024-03-01 08:00:00,false", b",3,13,1,1,1,,,"],
    # no column of its own for the note, one that the table lacks, and values that do not convert
    3: [b"pay_id,employee_id,badge_no,amount,fx_rate,pay_date,processed_at,approved,cost_centre", b"4,1,1,1.2345,x,2024-02-30,2024-01-01 25:00:00,yes,c", b"5,1,2,1,1,,,,c"],
}
STAFF = "file_id bigint, employee_id bigint, name string, department string, salary bigint, eff_date date"


def day(*parts):
    return dt.date(*parts)


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_dir(spark, "made-up-tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    landed = [(f, "b", f"raw/payroll.{f}.csv", 1, None, dt.datetime(2024, 1 + f, 1)) for f in FILES] + [
        (f, "b", f"raw/employees.{f}.json", 1, None, dt.datetime(2024, f, 15)) for f in (7, 8)]
    write("landed_files", landed, "file_id bigint, bucket string, path string, size_bytes bigint, content_type string, modified_at timestamp_ntz")
    write("payroll_csv", [(f, i + 1, bytearray(line)) for f, lines in FILES.items() for i, line in enumerate(lines)], "file_id bigint, line_no int, raw binary")
    write("employee_rows", [(7, 1, "Ada", "x", 5, day(2024, 1, 1)), (7, 2, "Bo", "x", 6, day(2022, 1, 1)), (7, 3, "Cy", "x", 6, None),
                            (8, 1, "Ada", "y", 5, day(2023, 6, 1)), (8, 2, "Bo", "x", 6, day(2021, 1, 1))], STAFF)
    start, end = dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
    write("employee_history", [(2, "Bo", "old", 6, day(2023, 1, 1), start, end, True), (3, "Cy", "old", 6, day(2023, 1, 1), start, end, True)],
          "employee_id bigint, name string, department string, salary bigint, eff_date date, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    common = (None, 0.3, 100, "valid_from", "valid_to", "is_current", "9999-12-31 23:59:59", "sch_stg", "sch_tgt")
    write("load_settings", [("payroll", ["pay_id"], ["processed_at"], None, ["pay_id"], *common),
                            ("employees", ["employee_id"], ["eff_date"], ["name", "department", "salary"], None, *common)],
          "table_name string, business_keys array<string>, order_by array<string>, tracked array<string>, not_null array<string>, `unique` array<string>, "
          "missing_threshold double, sample_rows int, valid_from_col string, valid_to_col string, is_current_col string, end_of_time string, "
          "staging_db string, target_db string")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_late_records_are_those_older_than_what_they_replace(spark, folder):
    assert rows(ER.employee_late_rows(spark, folder)) == [(7, 2, day(2022, 1, 1), day(2023, 1, 1)), (8, 1, day(2023, 6, 1), day(2024, 1, 1))]


def test_header_against_the_table(spark, folder):
    assert rows(PR.payroll_schema_drift_check(spark, folder)) == [(1, [], [], True, True), (2, [], [], False, True), (3, ["note"], ["cost_centre"], True, False)]


def test_values_that_do_not_convert(spark, folder):
    found = {(f, c): counts for f, c, *counts in rows(PR.payroll_type_conformance_report(spark, folder))}
    assert {k: v for k, v in found.items() if v[1]} == {(3, c): v for c, v in {
        "amount": [2, 1], "fx_rate": [2, 1], "pay_date": [1, 1], "processed_at": [1, 1], "approved": [1, 1]}.items()}
    assert found[1, "approved"] == [3, 0] and found[1, "note"] == [4, 0] and (3, "note") not in found and len(found) == 26


def test_keys(spark, folder):
    assert rows(PR.payroll_key_violations(spark, folder)) == [(1, None, 1)]
    assert rows(PR.payroll_primary_key(spark, folder)) == [(1, ["pay_id"], 1, False), (2, ["pay_id"], 0, True), (3, ["pay_id"], 0, True)]
    keys = rows(PR.payroll_candidate_keys(spark, folder))
    assert [k for k in keys if k[0] == 1] == [(1, c, 3, 3) for c in ("amount", "badge_no", "employee_id", "fx_rate")]
    assert [k for k in keys if k[0] == 3] == [(3, c, 2, 2) for c in ("amount", "badge_no", "fx_rate", "pay_id")]


def test_inferred_spec_and_its_tables(spark, folder):
    spec = [tuple(r) for r in PR.payroll_infer_table_spec(spark, folder).where("file_id = 1").orderBy("position").drop("file_id").collect()]
    assert spec == [
        (1, "Pay ID", "pay_id", "bigint", False), (2, "Employee ID", "employee_id", "bigint", True), (3, "Badge No", "badge_no", "string", True),
        (4, "Amount ($)", "amount", "decimal(4,3)", True), (5, "FX Rate", "fx_rate", "double", True), (6, "Pay Date", "pay_date", "date", False), (7, "Processed At", "processed_at", "timestamp_ntz", False),
        (8, "Approved?", "approved", "boolean", False), (9, "Note", "note", "string", False)]
    table = [tuple(r) for r in payroll_provision_tables(spark, folder).orderBy("position").collect()]
    assert [t[:2] for t in table] == list(enumerate(["pay_id", "employee_id", "badge_no", "amount", "fx_rate", "pay_date", "processed_at", "approved", "note", "valid_from", "valid_to", "is_current"], 1))
    assert [t[3] for t in table] == [True] * 9 + [False] * 3 and [t[1] for t in table if t[4]] == ["employee_id", "badge_no", "amount", "fx_rate"]
    assert table[3][2] == "decimal(38,3)"
