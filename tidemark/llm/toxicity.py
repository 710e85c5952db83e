"""Toxic documents by a gapped subsequence kernel over words, a support vector machine and Nystrom landmarks.

Two words are alike as far as they share subsequences of four letters; those with a gap count less, so inserted
characters, digits for letters and endings change an insult only a little. The landmarks are letter runs that tell toxic
training texts from clean ones: insults, which clean texts hardly ever hold, and telling runs, which clean texts hold now
and then but seldom twice. For either kind a linear machine over the landmarks' Nystrom features scores single words.
Because the kernel is a sum over subsequences, a machine folds into one table with a weight for each subsequence, and a
batch is scored in a few numpy passes. A whole text is judged by its worst word, its number of telling words and its
length together, turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices

DECAY = 0.5
# Places of a subsequence's other letters after its first.
PLACES = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
TABLE_BITS = 20
LANDMARKS = 64
RUN_LETTERS = (6, 5, 4)
# Bounds of the training sample: texts of either label, and characters in one of them.
TOXIC_TEXTS = 1500
CLEAN_TEXTS = 3000
TEXT_CHARS = 10_000
CLEAN_WORDS = 30_000
TEXTS_AT_ONCE = 300
GROW = 0.8
# A run's share among clean texts as a part of its share among toxic ones, at most: for insults among texts that hold the
# run, for telling runs among texts that hold it twice.
FALSE_SHARE = 0.01
FALSE_REPEATS = 0.1
HARD_WORDS = 3000
BREAK = 63
# Characters often written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


ACCENTED = "éèêëçàâäöüßñóíáúùûîïôœæåøìòõãýÿ"


def _letter_codes() -> np.ndarray:
    """1 to 26 for letters in either case, more for accented ones, 0 for signs, ``BREAK`` for white space."""
    codes = np.zeros(0x250, np.uint8)
    for c in range(0x250):
        letter = STAND_INS.get(chr(c), chr(c)).lower()[:1]
        if chr(c).isspace():
            codes[c] = BREAK
        elif "a" <= letter <= "z":
            codes[c] = ord(letter) - 96
        elif letter.isalpha():
            codes[c] = 27 + ACCENTED.index(letter) if letter in ACCENTED else 59
    return codes


CODES = _letter_codes()


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the texts without signs, each behind a ``BREAK``, and the n + 1 offsets; null counts as empty."""
    texts = [t or "" for t in texts]
    points = np.frombuffer("\n".join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 60 + points % 3).astype(np.uint8)
    kept = np.append(0, np.cumsum(codes > 0))
    return codes[codes > 0], kept[np.append(0, np.cumsum([len(t) + 1 for t in texts]))]


def word_sums(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the kernel sum with ``weights`` (one per letter subsequence), divided by the word's own length in the
    kernel, and the place of the ``BREAK`` before it, which counts as its first letter."""
    gap = codes == BREAK
    start = np.flatnonzero(gap[:-1] & ~gap[1:])
    if not len(start):
        return np.zeros(0, np.float32), start
    word = np.cumsum(gap, dtype=np.int32)
    sums = np.zeros(len(codes), np.float32)
    for places in PLACES:
        n = len(codes) - places[-1]
        if n <= 0:
            continue
        found = weights[_entries(codes, places)]
        found *= word[:n] == word[places[-1]:]
        sums[:n] += np.float32(DECAY ** (places[-1] - 3)) * found
    size = np.diff(np.append(start, len(codes))) - np.add.reduceat(gap, start, dtype=np.int32) + 1
    return np.add.reduceat(sums, start) / _norm(size), start


def _entries(codes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """The table entry of the subsequence at these places from each letter on."""
    n = len(codes) - places[-1]
    key = codes[:n].astype(np.uint32)
    for place in places:
        key = (key << np.uint32(6)) | codes[place:place + n]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def _norm(size: np.ndarray | int) -> np.ndarray:
    """A word's length in the kernel, from its number of letters with the ``BREAK``."""
    return np.sqrt(np.maximum(1, sum(DECAY ** (2 * (p[-1] - 3)) * np.maximum(0, size - p[-1]) for p in PLACES))).astype(np.float32)


def subsequence_table(run: np.ndarray) -> np.ndarray:
    """The weight of each subsequence in one landmark, so that ``word_sums`` gives the kernel with it."""
    table = np.zeros(1 << TABLE_BITS, np.float32)
    for places in PLACES:
        if len(run) > places[-1]:
            np.add.at(table, _entries(run, places), np.float32(DECAY ** (places[-1] - 3)))
    return table / _norm(len(run))


def _runs(codes: np.ndarray, n: int) -> np.ndarray:
    """Each place's run of ``n`` letters (the first may be a ``BREAK``) as one number, -1 where a run holds anything else."""
    out, whole = np.zeros(max(0, len(codes) - n + 1), np.int64), (codes > 0) & (codes < BREAK)
    good = np.ones(len(out), bool)
    for i in range(n):
        out = (out << 6) | codes[i:i + len(out)]
        if i:
            good &= whole[i:i + len(out)]
    good &= codes[:len(out)] > 0
    return np.where(good, out, -1)


def _run_documents(texts: list[str], n: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """(run of ``n`` letters, text number, how often) in order; only ``wanted`` runs if given. A few texts at a time."""
    found = [np.zeros((0, 3), np.int64)]
    for low in range(0, len(texts), TEXTS_AT_ONCE):
        codes, offsets = letters(texts[low:low + TEXTS_AT_ONCE])
        runs = _runs(codes, n)
        doc = low + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(runs)]
        keep = runs >= 0 if wanted is None else np.isin(runs, wanted)
        keys, often = np.unique(runs[keep] * TEXTS_AT_ONCE + doc[keep] - low, return_counts=True)
        found.append(np.stack([keys // TEXTS_AT_ONCE, low + keys % TEXTS_AT_ONCE, often], 1))
    pairs = np.concatenate(found)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def choose_landmarks(toxic: list[str], clean: list[str], most: int = LANDMARKS) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Insults and telling runs, each chosen for the texts that the earlier ones of its kind miss."""
    least, held = max(3, len(toxic) // 50), ({}, {})
    for n in RUN_LETTERS:
        pairs = _run_documents(toxic, n)
        values, counts = np.unique(pairs[:, 0], return_counts=True)
        values = values[counts >= least]
        pairs, wrong = pairs[np.isin(pairs[:, 0], values)], _run_documents(clean, n, values)
        for times, share, kind in ((1, FALSE_SHARE, held[0]), (2, FALSE_REPEATS, held[1])):
            right = pairs[pairs[:, 2] >= times]
            runs, first, counts = np.unique(right[:, 0], return_index=True, return_counts=True)
            seen = np.sort(wrong[wrong[:, 2] >= times, 0])
            false = np.searchsorted(seen, runs, "right") - np.searchsorted(seen, runs, "left")
            good = (counts >= least) & (false / max(1, len(clean)) <= share * counts / len(toxic))
            for value, low, count in zip(runs[good].tolist(), first[good].tolist(), counts[good].tolist(), strict=True):
                kind[n, value] = right[low:low + count, 1]
    codes = bytes(letters(toxic)[0])
    return _cover(held[0], len(toxic), codes, most), _cover(held[1], len(toxic), codes, most)


def _cover(held: dict[tuple[int, int], np.ndarray], texts: int, codes: bytes, most: int) -> list[np.ndarray]:
    """The runs that mark most texts not yet marked, one after the other."""
    left, chosen = np.ones(texts, bool), []
    while held and len(chosen) < most:
        gains = {k: int(left[docs].sum()) for k, docs in held.items()}
        n, value = max(gains, key=lambda k: (gains[k], k))
        if gains[n, value] < max(2, texts // 300):
            break
        chosen.append(np.frombuffer(_grown(bytes(value >> 6 * i & 63 for i in range(n - 1, -1, -1)), codes), np.uint8))
        left[held.pop((n, value))] = False
        held = {k: docs for k, docs in held.items() if gains[k] > 1}
    return chosen


def _grown(run: bytes, codes: bytes) -> bytes:
    """``run`` with the letters that nearly always stand before and behind it in ``codes``."""
    while len(run) < 16:
        places = [m.start() for m in re.finditer(re.escape(run), codes) if 0 < m.start() < len(codes) - len(run)]
        if not places:
            break
        for at, join in (*[(-1, lambda c: bytes([c]) + run)] * (run[0] != BREAK), (len(run), lambda c: run + bytes([c]))):
            letter, often = Counter(codes[i + at] for i in places).most_common(1)[0]
            if letter and (letter < BREAK or at < 0) and often >= GROW * len(places):
                run = join(letter)
                break
        else:
            break
    return run


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge, both labels weigh the same), the last one a constant."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * len(y) / 2 * cost / len(y)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        a, s = x[active], share[active]
        w = np.linalg.solve(np.eye(len(w)) * 1e-3 + (a * s[:, None]).T @ a, (a * s[:, None]).T @ y[active])
    return w


def fit_probability(values: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slopes and, last, the constant of a logistic curve through (values, toxic), slightly regularized."""
    x = np.column_stack([values, np.ones(len(values))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(len(w)) * 0.05, x.T @ (toxic - p) - 0.05 * w)
    return w


@dataclass
class WordMachine:
    """Weights of letter subsequences and a constant; words with a value above 0 are like the landmarks."""

    weights: np.ndarray
    constant: float

    @classmethod
    def fit(cls, marks: list[np.ndarray], toxic: list[bytes], clean: list[bytes]) -> WordMachine:
        """Tell the toxic texts' words that hold a landmark from the clean texts' words that hold none."""
        if not marks:
            return cls(np.zeros(1 << TABLE_BITS, np.float32), -1.0)
        known = re.compile(b"|".join(re.escape(m.tobytes()) for m in marks))
        alike, clean = [w for w in toxic if known.search(bytes([BREAK]) + w)], [w for w in clean if not known.search(bytes([BREAK]) + w)]
        others, every = clean[:CLEAN_WORDS], _stream(clean)
        tables = [subsequence_table(m) for m in marks]
        values, vectors = np.linalg.eigh(_kernel(_stream([m.tobytes().strip(bytes([BREAK])) for m in marks]), tables))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        for _ in range(3):  # clean words that the last machine took for toxic ones join the next one's sample
            w = fit_machine(_kernel(_stream([*alike, *others]), tables) @ whiten, np.append(np.ones(len(alike)), -np.ones(len(others))))
            machine = cls(np.tensordot((whiten @ w[:-1]).astype(np.float32), np.stack(tables), 1), float(w[-1]))
            hardest = np.argsort(-word_sums(every, machine.weights)[0], kind="stable")[:HARD_WORDS]
            others = sorted({*others, *(clean[i] for i in hardest)})
        return machine


@dataclass
class ToxicityModel:
    """The machines for insults and for telling words, and the logistic curve over what they find in a whole text."""

    insults: WordMachine
    telling: WordMachine
    curve: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text the value of its worst word from -1 to 1, the root of its number of telling words, whether there are
        two or more of them, and the root of its hundreds of words."""
        codes, offsets = letters(texts)
        sums, start = word_sums(codes, self.insults.weights)
        found = np.zeros((len(texts), 4))
        found[:, 0] = -1.0
        first = np.searchsorted(start, offsets)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            found[some, 0] = np.clip(np.maximum.reduceat(sums, first[some]) + self.insults.constant, -1, 1)
            telling = np.append(0, np.cumsum(word_sums(codes, self.telling.weights)[0] + self.telling.constant > 0))
            count = np.diff(telling[first])
            found[:, 1], found[:, 2], found[:, 3] = np.sqrt(count), count >= 2, np.sqrt(np.diff(first) / 100)
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.curve[:-1] + self.curve[-1], -30, 30)))


def fit(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """A model from labelled texts; without both labels or any telling letters it gives every text the same score."""
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    marks = choose_landmarks(toxic, clean) if toxic and clean else ([], [])
    words = [sorted({w for w in bytes(letters(texts)[0]).split(bytes([BREAK])) if w}, key=lambda w: (hash_word(w), w)) for texts in (toxic, clean) if any(marks)] or [[], []]
    model = ToxicityModel(*(WordMachine.fit(m, *words) for m in marks), np.array([0, 0, 0, 0, np.log((len(toxic) + 0.5) / (len(clean) + 1.5))]))
    if any(marks):
        texts = [*toxic, *clean]
        found = np.concatenate([model.features(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)])
        model.curve = fit_probability(found, np.append(np.ones(len(toxic)), np.zeros(len(clean))))
    return model


def _stream(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(bytes([BREAK]).join([b"", *words]), np.uint8)


def _kernel(stream: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The kernel of each word in a stream with each landmark."""
    return np.stack([word_sums(stream, t)[0] for t in tables], 1).astype(np.float64)


def hash_word(word: bytes) -> int:
    """A fixed order for taking a sample of words."""
    return int.from_bytes(word, "little") * 0x9E3779B97F4A7C15 % 2**61


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample: up to ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` labelled texts of at most ``TEXT_CHARS`` characters.

    Only labels whose crc32(id) modulo 5 is not 0 are used; the others stay for testing. Null labels, ids and texts are left out.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("pmod(crc32(cast(id as string)), 5) <> 0")
    # A few thousand ids with room for texts that are too long: small enough to broadcast whatever the input.
    ids = None
    for label, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS)):
        part = usable.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(2 * most)
        ids = part if ids is None else ids.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= TEXT_CHARS)
    chosen = texts.join(F.broadcast(ids), "id")
    sample = {}
    for label, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS)):
        sample[label] = [r[0] for r in chosen.where(F.col("label") == label).orderBy(F.xxhash64("id"), "text").limit(most).select("text").collect()]
    return fit(sample[1], sample[0])


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.score(part.column("text").to_pylist()))], ["id", "score"])
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, held_out, score, predicted) for every row; empty and null texts get the score of a harmless one.

    ``held_out`` marks ids that ``train`` never uses (a null id counts as held out), ``predicted`` is 1 from a score of 0.5 on.
    """
    found = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(_score(model), "id bigint, score double")
    return found.select(F.col("id").alias(id_col), F.coalesce(F.expr("pmod(crc32(cast(id as string)), 5) = 0"), F.lit(True)).alias("held_out"),
                        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic."""
    names = docs.columns
    place = names.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.rename_columns([str(i) for i in range(len(names))]), str(place)):
                clean = model.score(part.column(place).to_pylist()) < 0.5
                yield part.filter(pa.array(clean)).rename_columns(names)
    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
