"""Loads that stop anywhere leave the last published version, and can be run again."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import spark_rows
from tidemark.plans import tables
from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.loads import adopt_target, full_load, incremental_load
from tidemark.plans.tables import Warehouse
from tidemark.settings import LoadSettings

SCHEMA = "id bigint, name string, since date"
FIRST = [(1, "a", None), (2, "b", dt.date(2024, 1, 1)), (None, "no key", None)]
SECOND = [(1, "a", None), (2, "c", dt.date(2024, 1, 2)), (3, "d", None)]


class Stopped(Exception):
    """Stands for a lost driver."""


def settings(name):
    return LoadSettings(table_name=name, business_keys=["id"], order_by=["since"])


def stop_at(monkeypatch, step):
    """Stop the ``step``-th time that the warehouse writes a commit record or shows a table."""
    calls = {"n": 0}

    def counted(function):
        def run(*args, **kwargs):
            calls["n"] += 1
            if calls["n"] == step:
                raise Stopped
            return function(*args, **kwargs)
        return run

    monkeypatch.setattr(tables, "write_text_once", counted(tables.write_text_once))
    monkeypatch.setattr(Warehouse, "_show", counted(Warehouse._show))


@pytest.mark.parametrize("first, steps", [(True, (1, 7, 8)), (False, (1, 3, 4))])
def test_stopped_loads(spark, monkeypatch, first, steps):
    """The last step shows a commit that has happened; all others come before the commit."""
    s, load, rows = settings("crash_made_up"), full_load if first else incremental_load, FIRST if first else SECOND

    def fresh():
        wh = new_warehouse(spark)
        if not first:
            known = spark.createDataFrame([(1, "a", None, None), (2, "b", None, None)], f"{SCHEMA}, is_current boolean")
            adopt_target(wh, s, known)
        return wh

    def found(wh):
        target = wh.read(s.target_db, s.table_name)
        return None if target is None else spark_rows(target)

    whole = fresh()
    before = found(whole)
    load(whole, s, spark.createDataFrame(rows, SCHEMA), "2024-02-01 00:00:00")
    after = found(whole)
    assert len(after) == (2 if first else 4)
    for step in steps:
        wh = fresh()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at(patch, step)
            load(wh, s, spark.createDataFrame(rows, SCHEMA), "2024-02-01 00:00:00")
        again = Warehouse(spark, wh.root)  # a new session knows nothing but the files
        assert found(again) == (after if step == steps[-1] else before)
        if step != steps[-1]:
            load(again, s, spark.createDataFrame(rows, SCHEMA), "2024-02-01 00:00:00")
            assert found(again) == after


def test_closed_versions_are_written_once(spark):
    s, wh = settings("closed_made_up"), new_warehouse(spark)
    full_load(wh, s, spark.createDataFrame(FIRST, SCHEMA), "2024-01-01 00:00:00")
    files = []
    for month, name in ((2, "x"), (3, "y"), (4, "z")):
        result = incremental_load(wh, s, spark.createDataFrame([(1, name, None)], SCHEMA), f"2024-0{month}-01 00:00:00")
        assert (result.versions_closed, result.versions_opened) == (1, 1)
        closed = wh.read(s.target_db, s.table_name).where("not is_current")
        files.append({f for f in closed.inputFiles() if "/is_current=false/" in f})
        assert closed.count() == month - 1
    assert files[0] < files[1] < files[2]
    assert spark_rows(spark.table(wh.qualified(s.target_db, s.table_name))) == spark_rows(wh.read(s.target_db, s.table_name))


def test_two_writers_cannot_publish_the_same_version(spark):
    wh = new_warehouse(spark)
    tables.write_text_once(spark, f"{wh.root}/x/1.json", "a")
    with pytest.raises(FileExistsError):
        tables.write_text_once(spark, f"{wh.root}/x/1.json", "b")
    assert tables.read_text(spark, f"{wh.root}/x/1.json") == "a"


def test_many_loads_replace_views_once_and_see_other_writers(spark, monkeypatch):
    wh, shown = new_warehouse(spark), []
    show = Warehouse._show
    monkeypatch.setattr(Warehouse, "_show", lambda self, db, table, commit: (shown.append((table, commit.version)), show(self, db, table, commit)))
    with wh.views_at_end():
        for n in range(3):
            assert wh.publish("many_made_up", "t", spark.range(n)) == (n, 0)
        Warehouse(spark, wh.root).publish("many_made_up", "t", spark.range(9))
        assert wh.last_commit("many_made_up", "t").rows == 9
        assert shown == [("t", 4)]
        wh.publish("many_made_up", "t", spark.range(5))
    assert shown == [("t", 4), ("t", 5)]
    assert spark.table(wh.qualified("many_made_up", "t")).count() == 5
