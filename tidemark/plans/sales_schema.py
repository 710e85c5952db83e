"""A whole sales schema loaded into history tables in one run.

Customers, suppliers and parts come in one delivery each; orders and their items come year by year, each year loaded when
the next one begins. Every table has its own business key, and items are known by order and line together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.employee_reports import read_table
from tidemark.plans.loads import LoadResult, full_load, incremental_load
from tidemark.plans.tables import Warehouse
from tidemark.settings import LoadSettings

FIRST_LOAD = "1900-01-01 00:00:00"
YEAR_WITHOUT_DATE = 1899
# Table, business key and the date that deals its records into yearly deliveries.
SALES_TABLES: list[tuple[str, list[str], str | None]] = [
    ("customer", ["c_custkey"], None), ("supplier", ["s_suppkey"], None), ("part", ["p_partkey"], None),
    ("orders", ["o_orderkey"], "o_orderdate"), ("lineitem", ["l_orderkey", "l_linenumber"], "l_shipdate")]
RESULT_SCHEMA = ("table_name string, load_ts timestamp_ntz, rows_read bigint, null_keys bigint, versions_closed bigint, versions_opened bigint, "
                 "current_rows bigint")


def without_nan(df: DataFrame) -> DataFrame:
    """NaN as NULL in all floating columns."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floating}) if floating else df


def load_yearly(wh: Warehouse, s: LoadSettings, records: DataFrame, date_col: str | None) -> list[tuple[str, LoadResult]]:
    """Load ``records`` as one delivery, or as one for each year of ``date_col``; (load time, result) of each.

    Within a delivery the latest date of a key wins, then the greatest other columns in table order. Records without a
    date belong to the first delivery of all.
    """
    columns = records.columns
    if date_col is None:
        deliveries = [(FIRST_LOAD, records)]
    else:
        # Written by year once, so that a delivery reads its own records only.
        folder, year = wh.zone(f"deliveries/{s.table_name}"), F.coalesce(F.year(date_col), F.lit(YEAR_WITHOUT_DATE))
        records.withColumn("__year", year).write.partitionBy("__year").parquet(folder)
        dealt = wh.spark.read.schema(T.StructType([*records.schema.fields, T.StructField("__year", T.IntegerType())])).parquet(folder)
        years = sorted(r[0] for r in dealt.select("__year").distinct().collect())
        deliveries = [(f"{y + 1:04d}-01-01 00:00:00", dealt.where(F.col("__year") == y).select(*columns)) for y in years]
    results = []
    for load_ts, batch in deliveries:
        load = incremental_load if wh.filled(s.target_db, s.table_name) else full_load
        results.append((load_ts, load(wh, s, batch, load_ts, tie_break=s.tracked_columns(columns))))
    return results


def load_sales_schema(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Load all ``SALES_TABLES``; one row per delivery with what it changed and the open versions after it.

    Tables don't depend on each other, so their loads run side by side.
    """
    def load(table: tuple[str, list[str], str | None]) -> list[tuple]:
        name, keys, date_col = table
        s = LoadSettings(table_name=name, business_keys=keys, order_by=[date_col] if date_col else [])
        return [(name, load_ts, r.rows_read, r.null_keys, r.versions_closed, r.versions_opened, r.current_rows)
                for load_ts, r in load_yearly(wh, s, without_nan(tables[name]), date_col)]

    with ThreadPoolExecutor(len(SALES_TABLES)) as pool:
        rows = [row for found in pool.map(load, SALES_TABLES) for row in found]
    return wh.spark.createDataFrame(rows, RESULT_SCHEMA.replace("timestamp_ntz", "string")).withColumn("load_ts", F.col("load_ts").cast("timestamp_ntz"))


def sales_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sales_schema(new_warehouse(spark), {name: read_table(spark, data_dir, name) for name, _, _ in SALES_TABLES})


# Expected-result SQL (DuckDB): how many complete keys each table has been given up to each delivery.
CURRENT_ROWS_BY_DELIVERY_SQL = """
WITH keys AS (
  SELECT 'customer' AS table_name, 1899 AS year, CAST(c_custkey AS VARCHAR) AS key FROM customer
  UNION ALL SELECT 'supplier', 1899, CAST(s_suppkey AS VARCHAR) FROM supplier
  UNION ALL SELECT 'part', 1899, CAST(p_partkey AS VARCHAR) FROM part
  UNION ALL SELECT 'orders', coalesce(year(o_orderdate), 1899), CAST(o_orderkey AS VARCHAR) FROM orders
  UNION ALL SELECT 'lineitem', coalesce(year(l_shipdate), 1899), CAST(l_orderkey AS VARCHAR) || '/' || CAST(l_linenumber AS VARCHAR) FROM lineitem),
deliveries AS (SELECT table_name, year, count(*) AS rows_read, count(*) FILTER (WHERE key IS NULL) AS null_keys FROM keys GROUP BY ALL),
firsts AS (SELECT table_name, key, min(year) AS year FROM keys WHERE key IS NOT NULL GROUP BY ALL)
SELECT table_name, make_timestamp(year + 1, 1, 1, 0, 0, 0) AS load_ts, rows_read, null_keys,
       (SELECT count(*) FROM firsts f WHERE f.table_name = d.table_name AND f.year <= d.year) AS current_rows
FROM deliveries d"""
