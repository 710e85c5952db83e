"""Paths as Spark's readers take them, and what lies there."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """``path`` for a reader that takes patterns: ``* ? [ ] { }`` and backslashes stand for themselves."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())
