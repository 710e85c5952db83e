"""How the tokens of two tokenizers correspond, measured over a whole corpus.

Two tokenizers cut the same text at different bytes. Tokens whose byte ranges overlap are linked; a pair of ids that is
linked in many documents is a reliable translation from one vocabulary into the other. Equal texts are gathered first,
so that each text is tokenized once, however often the corpus repeats it, and counts as often as it occurs.

Texts are worked on in blocks. A block keeps, for each of its texts, which pairs occur how often. It adds each of its
pairs once to the corpus counts, and asks for each of them once, so the shuffles carry pairs of blocks, not of texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.text_arrays import slices
from tidemark.llm.token_ids import BYTE_UNITS, tokenizer_path
from tidemark.session import scratch_dir

BLOCK_BYTES = 16_000_000
MOST_WORDS = 600_000
MOST_LINKS = 8_000_000
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
TEXT_SCHEMA = "text_key binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups string"
# Of each block: its texts, its distinct pairs and the number of documents that link them; then, text after text, which
# of these pairs the text has (pair_at) and how often (links), n_pairs of them for each text.
BLOCK_SCHEMA = (f"block bigint, texts array<struct<{', '.join(c.replace(' ', ': ', 1) for c in TEXT_SCHEMA.split(', '))}>>, "
                "pairs array<bigint>, docs array<bigint>, n_pairs array<int>, pair_at array<int>, links array<int>")


def align(a_ids: list[int], a_sizes: list[int], b_ids: list[int], b_sizes: list[int]) -> tuple[list[tuple[int, int]], list[tuple[list[int], list[int]]]]:
    """Links and groups of two token sequences over the same bytes.

    A link is a pair of tokens whose byte ranges overlap. Groups are cut wherever both sequences end a token.
    """
    links, groups = [], []
    i = j = from_i = from_j = 0
    a_end, b_end = a_sizes[0] if a_sizes else 0, b_sizes[0] if b_sizes else 0
    while i < len(a_ids) and j < len(b_ids):
        links.append((a_ids[i], b_ids[j]))
        a_done, b_done = a_end <= b_end, b_end <= a_end
        if a_done and b_done:
            groups.append((a_ids[from_i:i + 1], b_ids[from_j:j + 1]))
            from_i, from_j = i + 1, j + 1
        if a_done:
            i += 1
            a_end += a_sizes[i] if i < len(a_ids) else 0
        if b_done:
            j += 1
            b_end += b_sizes[j] if j < len(b_ids) else 0
    return links, groups


def group_text(groups: list[tuple[list[int], list[int]]]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


class AlignedWords:
    """Words with their aligned tokens, each found once.

    Neither tokenizer has a token that reaches over a single blank between other characters, so texts are cut there and
    every word keeps its leading blank.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        units = {BYTE_UNITS.get(b, chr(b)): b for b in range(256)}
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.a_bytes = {i: bytes(units[c] for c in token) if all(c in units for c in token) else token.encode()
                        for token, i in vocabulary.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pair_numbers: dict[int, int] = {}
        self.pair_codes = array("q")
        self.measures, self.groups = array("q"), []
        self.links, self.ends = array("i"), array("q", [0])

    def _add(self, words: list[str]) -> None:
        """Tokenize and align new words."""
        a_all = self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        b_all = self.b.encode(words, num_threads=1)
        for word, encoded, b_ids in zip(words, a_all, b_all, strict=True):
            a_ids, whole = encoded.ids, (" " + word).encode()
            a_parts, b_parts = [self.a_bytes.get(i, b"") for i in a_ids], [self.b_bytes[i] for i in b_ids]
            if word and b"".join(a_parts) == whole == b"".join(b_parts):
                links, groups = align(a_ids, list(map(len, a_parts)), b_ids, list(map(len, b_parts)))
                for a, b in links:
                    code = a << 32 | b
                    number = self.pair_numbers.get(code)
                    if number is None:
                        number = self.pair_numbers[code] = len(self.pair_codes)
                        self.pair_codes.append(code)
                    self.links.append(number)
                self.measures.extend((len(a_ids), len(b_ids), len(groups), len(links), 0))
                self.groups.append(group_text(groups))
            else:
                self.measures.extend((0, 0, 0, 0, 1))
                self.groups.append("")
            self.ends.append(len(self.links))

    def texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: its measures and its groups as text; then (text, pair, links) wherever a text has a pair."""
        split = [SINGLE_BLANK.split(t) for t in texts]
        numbers = self.numbers
        new = list({w for words in split for w in words if w not in numbers})
        for low in range(0, len(new), 1000):
            part = new[low:low + 1000]
            self._add(part)
            for w in part:
                numbers[w] = len(numbers)
        found = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
        table = np.frombuffer(self.measures, np.int64).reshape(-1, 5)
        first = np.cumsum([0, *map(len, found)])
        flat = np.concatenate(found)
        sums = np.add.reduceat(table[flat], first[:-1], axis=0)
        bad = sums[:, 4] > 0
        sums[bad] = 0
        groups = self.groups
        joined = ["" if b else ";".join(map(groups.__getitem__, w.tolist())) for w, b in zip(found, bad, strict=True)]
        ends = np.frombuffer(self.ends, np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        flat, text = flat[~bad[text]], text[~bad[text]]
        sizes = ends[flat + 1] - ends[flat]
        upto = np.append(0, np.cumsum(sizes))
        pair = np.frombuffer(self.links, np.int32)[np.repeat(ends[flat] - upto[:-1], sizes) + np.arange(upto[-1])]
        keys, counts = np.unique(np.repeat(text, sizes) << 32 | pair, return_counts=True)
        codes = np.frombuffer(self.pair_codes, np.int64)[keys & 0xFFFFFFFF] if len(keys) else keys
        out = sums[:, :4].copy(), joined, keys >> 32, codes.copy(), counts
        del table, ends, pair
        if len(numbers) > MOST_WORDS or len(self.links) > MOST_LINKS:
            self._reset()
        return out


@lru_cache(maxsize=1)
def shared_words(byte_level: str, pieces: str) -> AlignedWords:
    """The word table of this process, which serves all tasks that run in it."""
    return AlignedWords(byte_level, pieces)


def _block(number: int, parts: list[tuple], with_groups: bool) -> pa.RecordBatch:
    """One block from parts of (text keys, numbers of documents, results of ``AlignedWords.texts``)."""
    first = np.cumsum([0, *(len(p[0]) for p in parts)])
    copies = np.concatenate([p[1] for p in parts])
    measures = np.concatenate([p[2] for p in parts])
    groups = [g for p in parts for g in p[3]]
    text = np.concatenate([p[4] + at for p, at in zip(parts, first, strict=False)])
    codes, pair_at = np.unique(np.concatenate([p[5] for p in parts]), return_inverse=True)
    docs = np.zeros(len(codes), np.int64)
    np.add.at(docs, pair_at, copies[text])
    keys = pa.concat_arrays([p[0] for p in parts])
    digests = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])
    texts = pa.StructArray.from_arrays(
        [keys, *(pa.array(m) for m in measures.T), digests, pa.array(groups if with_groups else [None] * len(groups), pa.string())],
        ["text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"])

    def one(values, kind=None) -> pa.Array:
        values = values if isinstance(values, pa.Array) else pa.array(values, kind)
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [pa.array([number]), one(texts), one(codes), one(docs), one(np.bincount(text, minlength=len(groups)), pa.int32()),
         one(pair_at, pa.int32()), one(np.concatenate([p[6] for p in parts]), pa.int32())],
        ["block", "texts", "pairs", "docs", "n_pairs", "pair_at", "links"])


def _align_blocks(byte_level: str, pieces: str, with_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = shared_words(byte_level, pieces), TaskContext.get().partitionId() << 32
        parts, held = [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text")
                parts.append((rows.column("text_key"), rows.column("n").to_numpy(), *words.texts(texts.to_pylist())))
                held += texts.nbytes
                if held >= BLOCK_BYTES:
                    yield _block(number, parts, with_groups)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield _block(number, parts, with_groups)
    return run


def _text_key(text_col: str):
    return F.unhex(F.sha2(F.col(text_col), 256))


def write_alignment(docs: DataFrame, folder: str, byte_level: str, pieces: str, text_col: str = "text", with_groups: bool = True) -> DataFrame:
    """Align every distinct text of ``docs`` and write the blocks to the new ``folder``; returns them.

    ``byte_level`` is the path of a byte-level tokenizers file, ``pieces`` that of a sentencepiece model that puts a
    blank before each text; every executor needs both. Null and empty texts have no tokens and are left out.
    """
    distinct = docs.select(F.col(text_col).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    distinct.select(_text_key("text").alias("text_key"), "n", "text").mapInArrow(
        _align_blocks(byte_level, pieces, with_groups), BLOCK_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder)


def vocabulary_links(blocks: DataFrame) -> DataFrame:
    """(a, b, n_docs, best): each pair of ids linked anywhere, the number of documents that link them, and whether no
    other partner of ``a`` is linked in more. A partition of the window holds one row per partner, at most a vocabulary."""
    counts = blocks.select(F.inline(F.arrays_zip("pairs", "docs"))).groupBy("pairs").agg(F.sum("docs").alias("n_docs"))
    ids = counts.select(F.shiftright("pairs", 32).cast("int").alias("a"), F.col("pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n_docs")
    return ids.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        answers = block.column("answers").flatten()
        at = np.argsort(answers.field("at").to_numpy())
        n_docs, best = answers.field("n_docs").to_numpy()[at], answers.field("best").to_numpy(zero_copy_only=False)[at]
        pair, links = block.column("pair_at").flatten().to_numpy(), block.column("links").flatten().to_numpy().astype(np.int64)
        upto = np.append(0, np.cumsum(block.column("n_pairs").flatten().to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(x))[upto]) for x in (links * best[pair], links * n_docs[pair])]
        texts = block.column("texts").flatten()
        yield pa.RecordBatch.from_arrays([*texts.flatten(), *map(pa.array, sums)], [f.name for f in texts.type] + ["n_best", "count_sum"])


def score_texts(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, its measures, and how well its links agree with those of the corpus."""
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    known = links.select((F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")).alias("pair"), "n_docs", "best")
    answers = asked.join(known, "pair").groupBy("block").agg(F.collect_list(F.struct("at", "n_docs", "best")).alias("answers"))
    return blocks.drop("pairs", "docs").join(answers, "block").mapInArrow(_score, f"{TEXT_SCHEMA}, n_best bigint, count_sum bigint")


def align_documents(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                    with_groups: bool = True) -> DataFrame:
    """How the tokens of ``byte_level`` (A) and ``pieces`` (B) correspond in each document.

    One row per row of ``docs``: id_col, n_a and n_b (tokens), n_groups (runs of tokens over the same bytes), n_links
    (overlapping tokens), n_best (links to the partner that the A token has in most documents), count_sum (documents
    that share a link, summed over the links), groups_sha256 and, if asked for, ``groups`` as ``a1,a2|b1;a3|b2,b3``.
    Both tokenizers see a blank before the text. Null and empty texts, and those that one of the tokenizers does not
    give back byte for byte, have no tokens: zeros and empty strings. Equal ids are rows of their own.
    """
    blocks = write_alignment(docs, scratch_dir(docs.sparkSession, "token-alignment"), byte_level, pieces, text_col, with_groups)
    numbers, strings = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], ["groups_sha256"] + ["groups"] * with_groups
    rows = docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("text_key"))
    return rows.join(score_texts(blocks, vocabulary_links(blocks)), "text_key", "left").select(
        F.col("id").alias(id_col), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers],
        *[F.coalesce(c, F.lit("")).alias(c) for c in strings])


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, as a byte-level and a sentencepiece vocabulary cut them."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"), with_groups=False)
