"""Joins against small per-dataset tables (one row per file, per table) without skew.

Joining record-level data to a per-file table on ``file_id`` with a shuffle
would send every record of one file to one task; a single file may hold a
large share of all records. Both sides are salted, so that a large file spreads
over many tasks; Spark broadcasts the small side where its bytes allow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64


def lookup_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                salt_cols: list[str] | None = None, salts: int = SALTS) -> DataFrame:
    """Join ``big`` to a small table keyed by ``on``.

    Each small row is repeated ``salts`` times, and big rows pick one copy by a hash of ``salt_cols``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    salt_cols = salt_cols or [c for c in big.columns if c not in on][:1]
    salted_small = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)).cast("int"))
    return salted_big.join(salted_small, on + ["__salt"], how).drop("__salt")
