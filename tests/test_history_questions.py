"""Repairs, effective dates and payroll costs on small histories made up for these tests."""

from __future__ import annotations

from comparing import spark_rows
from tidemark.plans.employee_timeline import effective_history
from tidemark.plans.payroll_costs import cost_by_department

BOUNDS = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
END = "9999-12-31 23:59:59"


def table(spark, rows, schema):
    """Rows whose times and dates are given as text."""
    names = [c.split()[0] for c in schema.split(", ")]
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], ", ".join(f"{n} string" for n in names))
    return text.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")])


def test_late_records_take_their_place(spark):
    records = table(spark, [
        (1, "2024-03-01", 1, "x"), (1, "2024-01-01", 2, "x"), (1, "2024-02-01", 3, "y"), (1, "2024-02-01", 1, "z"),
        (1, "2024-04-01", 1, "x"), (1, None, 9, "q"), (None, "2024-01-01", 9, "q"), (2, "2024-01-01", 1, None), (2, "2024-02-01", 1, None),
    ], "id int, day date, file int, team string")
    assert spark_rows(effective_history(records, "id", "day", ["file"], ["team"])) == spark_rows(table(spark, [
        (1, "x", "2024-01-01", "2024-02-01"), (1, "y", "2024-02-01", "2024-03-01"), (1, "x", "2024-03-01", None),
        (2, None, "2024-01-01", None)], "id int, team string, a date, b date"))


def test_costs_count_under_the_department_of_the_time(spark):
    employees = table(spark, [(1, "A", "2024-01-01", "2024-02-10", False), (1, "b ", "2024-02-10", END, True), (2, None, "2024-01-01", END, True)],
                      f"employee_id bigint, department string, {BOUNDS}")
    payments = spark.sql("""SELECT * FROM VALUES
        (1L, DATE'2024-02-28', TIMESTAMP_NTZ'2024-02-09 23:59:59', 1.5), (1L, DATE'2024-02-01', TIMESTAMP_NTZ'2024-02-01', 2),
        (1L, DATE'2024-02-28', TIMESTAMP_NTZ'2024-02-10', NULL), (2L, DATE'2024-02-28', TIMESTAMP_NTZ'2024-02-10', 4),
        (NULL, DATE'2024-02-28', TIMESTAMP_NTZ'2024-02-10', 8), (1L, NULL, NULL, 16), (1L, DATE'2024-02-03', TIMESTAMP_NTZ'2023-01-01', 32)
        AS t(employee_id, pay_date, processed_at, amount)""")
    found = {(str(r.month), r.department): (r.payments, r.employees, r.total_amount) for r in cost_by_department(payments, employees).collect()}
    assert found == {("2024-02-01", "A"): (2, 1, 3.5), ("2024-02-01", "b "): (1, 1, None), ("2024-02-01", None): (3, 2, 44), ("None", None): (1, 1, 16)}


def test_many_payments_of_an_employee_with_many_versions(spark):
    hours = "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, CAST({} AS int))"
    employees = spark.range(500).selectExpr("1L AS employee_id", "IF(id % 2 = 0, 'A', 'B') AS department",
                                            f"{hours.format('id')} AS valid_from", f"{hours.format('id + 1')} AS valid_to")
    payments = spark.range(3000).selectExpr("1L AS employee_id", "DATE'2024-01-01' AS pay_date", f"{hours.format('id % 600')} AS processed_at", "1 AS amount")
    costs = cost_by_department(payments, employees)
    assert {r.department: r.payments for r in costs.collect()} == {"A": 1250, "B": 1250, None: 500}
    # payments don't carry all versions of their employee
    assert "collect_list" not in costs._jdf.queryExecution().executedPlan().toString()
