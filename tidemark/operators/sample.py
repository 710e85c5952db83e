"""Repeatable first-N samples rendered as CSV lines, for type inference and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import csv_line


def sample_rows(df: DataFrame, columns: list[str], order_by: list[str], rows: int = 100,
                render: str = "csv") -> DataFrame:
    """The first ``rows`` records by ``order_by`` (ascending, NULL first), as (rank, csv_line).

    ``render="json"`` gives (rank, json_line) instead: one JSON object per record.

    ``orderBy(...).limit(n)`` plans as a distributed top-N (TakeOrderedAndProject),
    so only ``n`` rows per task reach the final merge. Dates render as
    yyyy-MM-dd, NULL as an empty field, and fields holding a comma, quote or
    line break are quoted with quotes doubled.
    """
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(rows)
    if render == "json":
        line = F.to_json(F.struct(*[F.col(c) for c in columns])).alias("json_line")
    elif render == "csv":
        line = csv_line(*[F.col(c) for c in columns]).alias("csv_line")
    else:
        raise ValueError(f"unknown rendering {render!r}")
    rendered = top.select(*[F.col(c) for c in order_by], line)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return rendered.select(F.row_number().over(w).cast("int").alias("rank"), f"{render}_line")
