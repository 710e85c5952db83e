"""The DDL text names the business key and is valid SQL."""

from __future__ import annotations

from dataclasses import replace

from tidemark.plans.employee_reports import table_settings
from tidemark.plans.loads import ddl_statements


def test_ddl_names_the_business_key(spark, sf_dir):
    s = table_settings(spark, sf_dir, "payroll")
    spec = [("pay_id", "bigint"), ("amount", "decimal(38,3)")]
    staging, target = ddl_statements(s, spec, ["amount"])[2:]
    assert "PRIMARY KEY (`pay_id`)" in staging and f"PRIMARY KEY (`pay_id`, `{s.valid_from_col}`)" in target
    assert "PRIMARY KEY (`amount`)" in ddl_statements(replace(s, business_keys=["other"]), spec, ["amount"])[2]
    assert "PRIMARY KEY" not in "".join(ddl_statements(replace(s, business_keys=["other"]), spec, []))
    for statement in ddl_statements(s, spec, []):
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
