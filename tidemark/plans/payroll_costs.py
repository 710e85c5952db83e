"""What payroll costs per month and department, from both histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.employee_replay import employee_rebuild_history
from tidemark.plans.payroll_history import payroll_history_load


def cost_by_department(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Payments, paid employees and total amount per month and department.

    A payment counts under the department that its employee had at ``processed_at``; it is NULL if none is known.
    Versions and payments stand in one sequence per employee, so each payment looks at the last version before it only,
    however many payments and versions an employee has.
    """
    columns = ["employee_id", "at", "version", "month", "amount"]
    versions = employees.where("employee_id IS NOT NULL AND valid_from IS NOT NULL AND department IS NOT NULL").select(
        "employee_id", F.col("valid_from").alias("at"), F.struct("valid_to", "department").alias("version"),
        F.lit(None).cast("date").alias("month"), F.lit(None).cast(payments.schema["amount"].dataType).alias("amount"))
    paid = payments.select("employee_id", F.col("processed_at").alias("at"), F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
                           F.trunc("pay_date", "month").alias("month"), "amount")
    # of versions that begin together the one that ends last is valid; payments at that time come after it
    in_time = Window.partitionBy("employee_id").orderBy("at", F.col("version").isNull(), "version.valid_to").rowsBetween(Window.unboundedPreceding, 0)
    placed = versions.select(*columns).unionByName(paid.select(*columns)).withColumn("last", F.last("version", ignorenulls=True).over(in_time))
    return placed.where("version IS NULL").select(
        "month", F.when(F.col("at") < F.col("last.valid_to"), F.col("last.department")).alias("department"), "employee_id", "amount").groupBy(
        "month", "department").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("employee_id").alias("employees"),
        F.sum("amount").cast("decimal(38,3)").alias("total_amount"))


def payroll_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs of the payments that are current after all payroll files."""
    return cost_by_department(payroll_history_load(spark, data_dir).where("is_current"), employee_rebuild_history(spark, data_dir))
