"""The sales schema loaded year by year."""

from __future__ import annotations

import datetime as dt

from comparing import duck_rows, duck_views, spark_rows
from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.sales_schema import CURRENT_ROWS_BY_DELIVERY_SQL, load_yearly, sales_schema_load
from tidemark.settings import LoadSettings


def test_open_versions_are_the_keys_delivered_so_far(spark, odd_dir):
    found = sales_schema_load(spark, odd_dir).select("table_name", "load_ts", "rows_read", "null_keys", "current_rows")
    assert spark_rows(found) == duck_rows(duck_views(odd_dir), CURRENT_ROWS_BY_DELIVERY_SQL)


def test_made_up_items_with_a_composite_key(spark):
    rows = [(1, 1, dt.date(2020, 5, 1), "a", 1.0), (1, 1, dt.date(2020, 5, 1), "b", None), (1, 2, None, "c", 1.0), (1, 2, dt.date(2021, 1, 1), "c", 1.0),
            (1, 1, dt.date(2021, 2, 1), "d", 1.0), (None, 1, dt.date(2021, 2, 1), "e", 1.0)]
    s, wh = LoadSettings(table_name="items_made_up", business_keys=["o", "n"], order_by=["day"]), new_warehouse(spark)
    results = load_yearly(wh, s, spark.createDataFrame(rows, "o bigint, n int, day date, note string, x double"), "day")
    assert [(ts, r.rows_read, r.null_keys, r.versions_closed, r.versions_opened, r.current_rows) for ts, r in results] == [
        ("1900-01-01 00:00:00", 1, 0, 0, 1, 1), ("2021-01-01 00:00:00", 2, 0, 0, 1, 2), ("2022-01-01 00:00:00", 3, 1, 1, 1, 2)]
    assert {(r.n, r.note, r.is_current) for r in wh.read(s.target_db, s.table_name).collect()} == {(2, "c", True), (1, "b", False), (1, "d", True)}
