"""Manifest, routing and plan shape."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.plans import employee_history as eh
from tidemark.sources.landing import file_manifest, route_by_path


def test_extension_format_and_table(spark):
    # made-up object keys covering the naming rules
    paths = ["raw/employees.00000012.json", "raw/payroll.00000003.CSV", "raw/x.PARQUET", "raw/.keep", "raw/README",
             "raw/payroll.00000000.csv.gz", "raw/audit log 1.TXT", "raw/employees.00000012.retry1.Json"]
    landed = spark.createDataFrame([(i, "b", p, 0, None, dt.datetime(2024, 1, 1)) for i, p in enumerate(paths)],
                                   "file_id bigint, bucket string, path string, size_bytes bigint, "
                                   "content_type string, modified_at timestamp_ntz")
    m = {r.path: (r.extension, r.file_format, r.content_type) for r in file_manifest(landed).collect()}
    assert m["raw/employees.00000012.json"] == ("json", "json", "unknown")
    assert m["raw/payroll.00000003.CSV"][:2] == ("csv", "csv")
    assert m["raw/x.PARQUET"][:2] == ("parquet", "parquet")
    assert m["raw/.keep"][:2] == (None, None) and m["raw/README"][:2] == (None, None)
    assert m["raw/payroll.00000000.csv.gz"][:2] == ("gz", None)
    routes = {r.path: r.table_name for r in route_by_path(landed).collect()}
    assert routes["raw/.keep"] == "" and routes["raw/README"] == "README"
    assert routes["raw/employees.00000012.retry1.Json"] == "employees"
    assert routes["raw/audit log 1.TXT"] == "audit log 1"


def test_merge_plan_has_no_python_or_cartesian_nodes(spark, sf_dir):
    plan = eh.employee_scd2_upsert(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_samples_render_csv_and_json(spark):
    from tidemark.operators.sample import sample_rows

    # made-up records, one needing CSV quoting
    df = spark.createDataFrame([(2, 'b, "x"'), (1, None), (3, "c")], "k bigint, v string")
    csv = [r.csv_line for r in sample_rows(df, ["k", "v"], ["k"], 2).orderBy("rank").collect()]
    assert csv == ["1,", '2,"b, ""x"""']
    js = [r.json_line for r in sample_rows(df, ["k", "v"], ["k"], 1, render="json").collect()]
    assert js == ['{"k":1}']
