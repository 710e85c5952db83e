"""Order status history: two batches of orders merged into an SCD Type 2 table.

Answers "how did each customer's latest order status and priority change
between two loads?". Orders before a cut-off date form the first batch and the
rest (undated orders included) the second; orders without a customer are
set aside. Per customer the newest order of a batch wins (order date, then
order key, both descending), and a change of status or priority closes the
customer's current version and opens a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import scd2_upsert

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]


def order_status_history(orders: DataFrame, cutoff: str = "1998-01-01",
                         first_load_ts: str = "2024-01-01 00:00:00",
                         second_load_ts: str = "2024-02-01 00:00:00") -> DataFrame:
    """Full load of the orders before ``cutoff``, then an incremental load of the rest."""
    orders = orders.select(*ORDER_COLUMNS)
    before = F.coalesce(F.col("o_orderdate") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    common = dict(keys=["o_custkey"], order_by=["o_orderdate", "o_orderkey"],
                  tracked=["o_orderstatus", "o_orderpriority"])
    first, _ = scd2_upsert(None, orders.where(before), load_ts=first_load_ts, **common)
    second, _ = scd2_upsert(first, orders.where(~before), load_ts=second_load_ts, **common)
    return second


def order_history_job(spark, data_dir: str) -> DataFrame:
    """The order status history of the orders table in ``data_dir``."""
    import os

    return order_status_history(spark.read.parquet(os.path.join(data_dir, "orders.parquet")))


# Expected-result SQL (DuckDB): the newest order per customer and batch; a version
# opens at a customer's first batch and wherever status or priority differs
# from the previous batch's; it closes when the next version opens.
ORDER_STATUS_HISTORY_SQL = """
WITH b AS (
  SELECT *, CASE WHEN o_orderdate < TIMESTAMP '1998-01-01' THEN TIMESTAMP '2024-01-01 00:00:00'
                 ELSE TIMESTAMP '2024-02-01 00:00:00' END AS load_ts
  FROM orders WHERE o_custkey IS NOT NULL),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY o_custkey, load_ts
                        ORDER BY o_orderdate DESC, o_orderkey DESC) AS rn FROM b) WHERE rn = 1),
s AS (
  SELECT *, lag(o_orderstatus) OVER k AS ps, lag(o_orderpriority) OVER k AS pp,
         row_number() OVER k AS pos
  FROM w WINDOW k AS (PARTITION BY o_custkey ORDER BY load_ts)),
v AS (
  SELECT * FROM s WHERE pos = 1 OR ps IS DISTINCT FROM o_orderstatus OR pp IS DISTINCT FROM o_orderpriority)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       load_ts AS valid_from,
       coalesce(lead(load_ts) OVER (PARTITION BY o_custkey ORDER BY load_ts), TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       lead(load_ts) OVER (PARTITION BY o_custkey ORDER BY load_ts) IS NULL AS is_current
FROM v"""
