"""tidemark: profile, check, type and load landed files into SCD Type 2 history tables on Spark.

Every operator is a plain function that takes and returns DataFrames; only the
pipelines in :mod:`tidemark.plans` and :mod:`tidemark.streaming` write tables.
"""

__version__ = "0.1.0"
