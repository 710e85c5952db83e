"""Token id files: documents as compressed id streams in document order, and the way back.

A file is a Parquet file whose rows are shards of about ``SHARD_IDS`` ids. A shard holds whole documents, one frequency
table and several blocks (see ``rans``) that are decoded independently. Spark commits the files, so a lost executor
leaves no half-written ones, and any store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import rans
from tidemark.llm.text_arrays import slices
from tidemark.llm.token_ids import END_ID, shared_tokenizer, tokenizer_path
from tidemark.session import scratch_dir

SHARD_IDS = 2_000_000
BLOCK_IDS = 500_000
SHARDS_IN_FILE = 16
SCHEMA = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, freq binary, blocks array<binary>"


def _shard(part: int, start: int, ids: np.ndarray, doc_ids: list, sizes: np.ndarray) -> pa.RecordBatch:
    table = rans.Table.fit(ids)
    blocks = [rans.encode(ids[i:i + BLOCK_IDS], table) for i in range(0, len(ids), BLOCK_IDS)]
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([start]), pa.array([len(ids)]), pa.array([doc_ids], pa.list_(pa.int64())),
        pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([table.pack()], pa.binary()), pa.array([blocks], pa.list_(pa.binary()))],
        ["part", "start", "n_ids", "doc_ids", "doc_sizes", "freq", "blocks"])


def _write(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = shared_tokenizer(path, end_id), TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes, held = [], [], [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                found, first = tokenizer.encode(rows.column("text").to_pylist())
                ids.append(found)
                doc_ids += rows.column("id").to_pylist()
                sizes.append(np.diff(first))
                held += len(found)
                if held >= SHARD_IDS:
                    yield _shard(part, start, np.concatenate(ids), doc_ids, np.concatenate(sizes))
                    start, ids, doc_ids, sizes, held = start + held, [], [], [], 0
        if held:
            yield _shard(part, start, np.concatenate(ids), doc_ids, np.concatenate(sizes))
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Write the ids of whole ``docs`` in ascending ``id_col`` order (null ids first) to the new ``folder``.

    ``tokenizer`` is the path of a tokenizers file that every executor has. Each document ends with ``end_id``; a null
    text has that id only. Rows with equal ids follow each other by text.
    """
    docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions(
        "id", "text").mapInArrow(_write(tokenizer, end_id), SCHEMA).write.option("compression", "none").option(
        "maxRecordsPerFile", SHARDS_IN_FILE).parquet(folder)


def _read(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            table = rans.Table.unpack(shard.column("freq")[0].as_py())
            ids = np.concatenate([np.zeros(0, np.uint32), *(rans.decode(x.as_buffer(), table) for x in shard.column("blocks")[0])])
            sizes = shard.column("doc_sizes").flatten().to_numpy()
            upto = np.append(0, np.cumsum(sizes))
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(upto[:-1], upto[1:], strict=True)]
            columns = [pa.array(np.full(len(sizes), shard.column("part")[0].as_py(), np.int32)), shard.column("doc_ids").flatten(),
                       pa.array(upto[:-1] + shard.column("start")[0].as_py()), pa.array(sizes), pa.array(sums, pa.int64())]
            names = ["part", "id", "start", "n_tokens", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(upto.astype(np.int32), pa.array(ids.astype(np.int64))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return read


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document: (id_col, start, n_tokens, ids_crc32[, ids]); ``start`` counts the ids of all documents before it."""
    files = spark.read.schema(SCHEMA).parquet(folder)
    schema = "part int, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    # One row per part of the writing job, so this window stays small whatever the input.
    parts = files.groupBy("part").agg(F.max(F.col("start") + F.col("n_ids")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.mapInArrow(_read(with_ids), schema).join(parts, "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what is read back."""
    folder = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, folder, with_ids=False)
