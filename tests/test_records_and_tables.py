"""Splitting records, settling header names, repairing bytes, matching paths, and tables of other owners."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.names import normalize_names, normalize_names_expr
from tidemark.functions.text import csv_fields, repair_utf8
from tidemark.operators.profile import column_stats
from tidemark.plans.tables import Warehouse
from tidemark.session import scratch_dir
from tidemark.sources.files import relative_path


@pytest.mark.parametrize("record, fields", [
    (",a,b", ["", "a", "b"]), ("", [""]), (",", ["", ""]), ('"a,""b""",c', ['a,"b"', "c"]), ('a,"x\ny",', ["a", "x\ny", ""]),
    ('"' + '""' * 20_000 + '",z', ['"' * 20_000, "z"]),
])
def test_record_splits_into_its_fields(spark, record, fields):
    assert spark.createDataFrame([(record,)], "r string").select(csv_fields(F.col("r"))).first()[0] == fields


@pytest.mark.parametrize("header, names", [
    (["Employee ID", "employee-id", "Employee ID 2"], ["employee_id", "employee_id_2", "employee_id_2_2"]),
    (["a", "A", "a"], ["a", "a_2", "a_3"]), (["", "1st"], ["col_1", "col_1st"]),
])
def test_header_names_differ(spark, header, names):
    assert normalize_names(header) == names
    assert spark.createDataFrame([(header,)], "h array<string>").select(normalize_names_expr(F.col("h"))).first()[0] == names


@pytest.mark.parametrize("raw, text", [
    (b"a\xe2\x82b", "a??b"), (b"ok \xc3\xa9", "ok é"), (b"\xff\xff", "??"), (b"\xf0\x9f\x98\x80\x80", "\U0001f600?"), (b"\xed\xa0\x80", "???"), (b"", ""),
])
def test_each_stray_byte_is_replaced(spark, raw, text):
    assert spark.createDataFrame([(bytearray(raw),)], "b binary").select(repair_utf8("b")).first()[0] == text


def test_plus_sign_in_a_path_stays(spark):
    row = spark.createDataFrame([("file:///zone/raw/a+b%20c.json",)], "p string")
    assert row.select(relative_path(F.col("p"), "/zone")).first()[0] == "raw/a+b c.json"


def test_quartiles_do_not_depend_on_exchange_reuse(spark, sf_dir):
    prices = spark.read.parquet(f"{sf_dir}/lineitem.parquet").select("l_extendedprice")
    exact = prices.select(F.percentile("l_extendedprice", F.lit(0.5))).first()[0]
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert column_stats(prices).first()["q50"] == pytest.approx(float(exact))
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_tables_of_another_owner_survive(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS other_owner")
    spark.sql("CREATE TABLE IF NOT EXISTS other_owner.payroll AS SELECT 1 AS x")
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"))
    assert wh.create_table("other_owner", "payroll", [("y", "bigint")])
    assert wh.read("other_owner", "payroll").columns == ["y"]
    assert [tuple(r) for r in spark.table("other_owner.payroll").collect()] == [(1,)]
