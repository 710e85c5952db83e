"""Text quality from weak labels: simple labelers vote, their reliabilities are estimated, and a linear scorer learns.

Each labeler judges one trait of a text (repeated words, capitals, signs, word length, digits) as good, bad or
undecided. Expectation-maximisation over the counts of all vote patterns estimates how far each one can be trusted.
The posteriors are the labels for a linear scorer over hashed words and word shapes, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Words, mix, slices, utf8
from tidemark.session import materialize

# Bad from the first value on, good up to the second, undecided between them.
LABELERS = {
    "same word again": (0.2, 0.06),
    "few different words": (0.75, 0.6),
    "capitals": (0.5, 0.2),
    "signs": (0.12, 0.06),
    "word length": (0.7, 0.4),
    "digits": (0.3, 0.1),
}
SAMPLE_TEXTS = 3000
DIMENSIONS = 2048
SHAPES = 512


def _traits(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """(texts x labelers) The value of each trait, higher for worse texts."""
    n, count = len(offsets) - 1, np.maximum(1, np.diff(words.first))
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    again = np.bincount(words.doc[1:][(words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])], minlength=n) / count
    different = np.bincount(np.unique(np.stack([words.doc.astype(np.uint64), words.hash], 1), axis=0)[:, 0].astype(np.int64), minlength=n)
    upper, lower = per_text((data >= 65) & (data <= 90)), per_text((data >= 97) & (data <= 122))
    size = np.maximum(1, np.diff(offsets))
    signs = per_text((data > 32) & (data < 128) & ~((data >= 48) & (data <= 57)) & ~((data | 32) >= 97) & (data != 44) & (data != 46)) / size
    length = np.bincount(words.doc, words.end - words.start, minlength=n) / count
    # Longer texts repeat words by nature, so the share of different words is compared with a slowly falling one.
    few = 1 - different / np.minimum(count, 8 * count ** 0.75)
    return np.stack([again, few, upper / np.maximum(1, upper + lower), signs, np.minimum(1, np.abs(length - 5.5) / 8), per_text((data >= 48) & (data <= 57)) / size], 1)


def votes(traits: np.ndarray) -> np.ndarray:
    """One number per text: for each labeler a ternary digit, 0 undecided, 1 good, 2 bad."""
    bad, good = np.array(list(LABELERS.values())).T
    return np.where(traits >= bad, 2, np.where(traits <= good, 1, 0)) @ 3 ** np.arange(len(LABELERS))


def features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two hashed features per word: the word itself, and its shape (case, length, signs behind it, same as the last one)."""
    after = data[np.minimum(words.end, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
    first, last = data[words.start], data[words.end - 1]
    same = np.append(False, words.hash[1:] == words.hash[:-1])[:len(words.hash)]
    shape = ((first < 97).astype(np.uint64) | (last < 97).astype(np.uint64) << np.uint64(1) | same.astype(np.uint64) << np.uint64(2)
             | np.minimum(words.end - words.start, 15).astype(np.uint64) << np.uint64(3) | after.astype(np.uint64) << np.uint64(8))
    return (words.hash % np.uint64(DIMENSIONS - SHAPES)).astype(np.int64), (DIMENSIONS - SHAPES + mix(shape + np.uint64(1)) % np.uint64(SHAPES)).astype(np.int64)


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(votes(_traits(data, offsets, Words(data, offsets))).astype(np.int32))], ["id", "pattern"])


def fit_labelers(counts: dict[int, int], steps: int = 200) -> tuple[np.ndarray, dict[int, float]]:
    """Each labeler's chances of its three votes on bad and good texts, and the probability of good for each pattern."""
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns.tolist()], float)
    vote = patterns[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    chance = np.array([[0.3, 0.3, 0.4], [0.2, 0.75, 0.05]])[:, None, :].repeat(len(LABELERS), 1)
    share, prior = np.array([0.2, 0.8]), np.array([[0.3, 0.3, 0.4], [0.2, 0.75, 0.05]])
    one = np.eye(3)[vote]
    for _ in range(steps):
        log = np.log(share) + np.einsum("pls,cls->pc", one, np.log(chance))
        p = np.exp(log - log.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weight = n[:, None] * p
        share = (weight.sum(0) + 1) / (n.sum() + 2)
        chance = np.einsum("pc,pls->cls", weight, one) + 5 * prior[:, None, :]
        chance /= chance.sum(2, keepdims=True)
    return chance, dict(zip(patterns.tolist(), p[:, 1].tolist(), strict=True))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            words = Words(data, offsets)
            rows = np.zeros((part.num_rows, DIMENSIONS), np.float32)
            for f in features(data, words):
                np.add.at(rows, (words.doc, f), 1)
            rows /= np.maximum(1, np.diff(words.first))[:, None]
            yield pa.RecordBatch.from_arrays([part.column("pattern"), pa.array([r.tobytes() for r in rows], pa.binary())], ["pattern", "x"])


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic weights for word frequencies and probabilities of good, the last one a constant."""
    scale = np.sqrt((x ** 2).mean(0)) + 1e-3
    x, w, speed = np.column_stack([x / scale, np.ones(len(x), np.float32)]), np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed + x.T @ (good - p).astype(np.float32) / len(x) - 1e-3 * w
        w += 0.02 * speed
    return np.append(w[:-1] / scale, w[-1])


def _score(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                words = Words(data, offsets)
                value = sum(weights[f] for f in features(data, words))
                mean = np.bincount(words.doc, value, minlength=part.num_rows) / np.maximum(1, np.diff(words.first)) + weights[-1]
                mean[np.diff(words.first) == 0] = -30
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(mean, -30, 30))))], ["id", "score"])
    return score


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, predicted) for every row: the probability of a good text, and 1 from 0.5 on.

    All texts vote; the scorer is fitted on ``SAMPLE_TEXTS`` of them. Texts without words, null ones too, score near 0.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    patterns = materialize(texts.mapInArrow(_patterns, "id bigint, pattern int"))
    counts = {r[0]: r[1] for r in patterns.groupBy("pattern").count().collect()}  # at most 3 ** 6 rows
    _, good = fit_labelers(counts or {0: 1})
    sample = patterns.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
    rows = texts.join(F.broadcast(sample), "id").select("pattern", "text").mapInArrow(_frequencies, "pattern int, x binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    weights = fit_scorer(x, np.array([good[p] for p in rows.column("pattern").to_pylist()])) if len(x) else np.zeros(DIMENSIONS + 1)
    return texts.mapInArrow(_score(weights), "id bigint, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
