"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before has kept and returns what it keeps, with the columns of
``documents``; the last one returns the packed pieces. Between stages the documents are written as Parquet below the
checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates, packing, personal_data, phrase_index, toxicity
from tidemark.llm.token_ids import tokenizer_path
from tidemark.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents predicted toxic go."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages go."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data give way to their kind in brackets; ``n_chars`` follows."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents become pieces of fixed-length sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
