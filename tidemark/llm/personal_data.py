"""Personal data in texts, found with Spark SQL functions alone.

Patterns propose spans. Spans that pass their kind's own check (number ranges, check digit, count of digits) always
count. The others are judged by weak supervision: labelers look at the pattern's check, at lists of known values and at
the words before the span, and vote. Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is, and its posteriors train a logistic span classifier, which adds the spans that it takes for real.
Wider patterns and context words propose more spans where no certain one is: addresses with "at" and "dot" written out,
phone numbers without a country. These never count by their check alone; the classifier decides.
Only vote patterns and their counts (at most ``2 ** 4`` per kind) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Spans of wider patterns, and the kind that they are reported as.
WIDER = {"written_email": "email", "local_phone": "phone"}
# A run of characters is tried from its first one only, or from the end of the last match: the same matches in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "written_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?: ?[(\[{] ?at ?[)\]}] ?[a-z0-9-]++(?:(?:\.| dot | ?[(\[{] ?dot ?[)\]}] ?)[a-z0-9-]++)++| at [a-z0-9-]++(?: dot [a-z0-9-]++)++)",
    # An area code in brackets, three groups of a North American number, or any number (but no date) behind a word for phones.
    "local_phone": r"(?i)(?=[(0-9])(?<![0-9+.-])(?:\([0-9]{2,5}\) ?[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,3}|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1[0-9]{4}"
                   r"|(?<=\b(?:phone|tel|telephone|telefon|call|mobile|mobil|fax|cell|handy|tél|téléphone|teléfono)[.:]{0,2} {0,2})(?![0-9]{4}-[0-9]{2}-[0-9]{2})\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?![0-9]|[.-][0-9])",
}
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+", "written_email": None, "local_phone": None}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Known values: common top-level domains, first digits of card issuers, calling codes.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(10|127|172|192)\.",
    "card": r"^(4|5[1-5]|3[47]|6011|65|2[2-7])",
    "phone": r"^\+(1|33|34|39|44|49|61|81|86|91)",
    "written_email": r"(?i)\b(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "local_phone": r"^\(?(0|[2-9][0-9]{2}\b)",
}
CONTEXT = {
    "email": r"(?i)(mail|contact|write|from|to|courriel|correo)\W*$",
    "ip": r"(?i)(ip|address|host|server|client|login from)\W*$",
    "card": r"(?i)(card|visa|mastercard|amex|credit|carte|karte|tarjeta)\W*(no|number|nr)?\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|cell|telefon|handy|appel\w*)\W*$",
}
CONTEXT |= {wide: CONTEXT[kind] for wide, kind in WIDER.items()}
SHAPE = {
    "email": r"^[A-Za-z][^@]{1,63}@",
    "ip": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}$",
    "written_email": r"^[A-Za-z][^ ]{1,63} ?\W?",
    "local_phone": r"^\(?[0-9]{2,5}\)?[ ./-]{0,2}[0-9]{3,}",
    "phone": r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?([ .-]?[0-9]{2,4}){2,4}$",
}
VOTERS = ("check", "known", "context", "shape")
MARK = "\u0001"
BEFORE_CHARS = 40


def passes_check(kind: str, found: Column) -> Column:
    """Whether a match is certain by its kind's own rule."""
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = F.regexp_replace(found, "[ -]", "")
        return F.length(digits).between(14, 19) & F.when(F.length(digits) <= 19, F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(10, 15)
    if kind == "local_phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(7, 15)
    if kind == "written_email":
        return found.rlike(r"[^A-Za-z][A-Za-z]{2,}$")
    return F.lit(True)


def pieces(text: Column, kind: str) -> Column:
    """The text cut at the matches of a kind: every second piece is a match."""
    cut = F.split(F.regexp_replace(F.translate(text, MARK, "\u0002"), PATTERNS[kind], f"{MARK}$0{MARK}"), MARK)
    return F.when(F.contains(text, F.lit(NEEDS[kind])), cut).otherwise(F.array(text)) if NEEDS[kind] else cut


def _votes(kind: str, found: Column, before: Column) -> Column:
    """The labelers' votes as bits."""
    votes = (passes_check(kind, found), found.rlike(KNOWN[kind]), F.coalesce(before, F.lit("")).rlike(CONTEXT[kind]), found.rlike(SHAPE[kind]))
    total = F.lit(0)
    for bit, vote in enumerate(votes):
        total = total + F.when(vote, 1 << bit).otherwise(0)
    return total


@dataclass
class SpanClassifier:
    """Logistic weights of the votes for each kind, and the estimated reliabilities (right when real, wrong when not)."""

    weights: dict[str, list[float]]
    reliabilities: dict[str, list[tuple[float, float]]]

    def accepts(self, kind: str, votes: Column) -> Column:
        """Whether spans with these votes are taken for personal data; those of ``KINDS`` that pass their check always are."""
        good = [v for v in range(1 << len(VOTERS)) if v & 1 and kind in KINDS or self.value(kind, v) > 0]
        return votes.isin(good)

    def value(self, kind: str, votes: int) -> float:
        """Log-odds of a vote pattern."""
        w = self.weights.get(kind, [0.0] * len(VOTERS) + [-1.0])
        return w[-1] + sum(w[i] for i in range(len(VOTERS)) if votes >> i & 1)


def fit_reliabilities(counts: dict[int, int], steps: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: votes when real, votes when not, and each pattern's posterior."""
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns.tolist()], float)
    votes = (patterns[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)
    share, real, other = 0.5, np.full(len(VOTERS), 0.8), np.full(len(VOTERS), 0.2)
    real[0], other[0] = 0.95, 0.05
    for _ in range(steps):
        a = np.log(share) + votes @ np.log(real) + (1 - votes) @ np.log(1 - real)
        b = np.log(1 - share) + votes @ np.log(other) + (1 - votes) @ np.log(1 - other)
        p = 1 / (1 + np.exp(np.clip(b - a, -50, 50)))
        share = float(np.clip((n @ p + 1) / (n.sum() + 2), 0.01, 0.99))
        real = ((n * p) @ votes + 4 * 0.8) / (n @ p + 4)
        other = ((n * (1 - p)) @ votes + 4 * 0.2) / (n @ (1 - p) + 4)
    return real, other, p


def fit_classifier(rows: list[tuple[str, int, int]]) -> SpanClassifier:
    """Fit on (kind, votes, number of spans)."""
    weights, reliabilities = {}, {}
    for kind in (*KINDS, *WIDER):
        counts = {votes: n for k, votes, n in rows if k == kind}
        if not counts:
            continue
        doubt = max(1, sum(counts.values()) // 20)  # patterns without any vote are taken to exist, even if none was seen
        counts[0] = counts.get(0, 0) + doubt
        real, other, p = fit_reliabilities(counts)
        x = np.array([[v >> i & 1 for i in range(len(VOTERS))] + [1] for v in sorted(counts)], float)
        n, w = np.array([counts[v] for v in sorted(counts)], float), np.zeros(len(VOTERS) + 1)
        n = n / n.sum() * 100
        for _ in range(50):
            q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (n * q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (n * (p - q)) - 0.1 * w)
        weights[kind] = [float(v) if math.isfinite(v) else 0.0 for v in w]
        reliabilities[kind] = list(zip(real.tolist(), other.tolist(), strict=True))
    return SpanClassifier(weights, reliabilities)


def _hidden(kind: str):
    def hidden(piece: Column, i: Column) -> Column:
        return F.when((i % 2 == 1) & passes_check(kind, piece), F.repeat(F.lit("\u0002"), F.length(piece))).otherwise(piece)
    return hidden


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, kind, start, stop, votes) for each match in each text, and one row with a null kind for each text.

    Offsets count code points, ``stop`` is exclusive. The result is stored, so ``row`` stays what it is.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    # Wider patterns see the text without the certain spans, in whose places stand as many marks.
    texts = texts.withColumn("rest", F.col("text"))
    for kind in KINDS:
        texts = texts.withColumn("cut", pieces(F.col("rest"), kind)).withColumn("rest", F.array_join(F.transform("cut", _hidden(kind)), ""))

    def parts(kind: str) -> Column:
        return F.transform(pieces(F.col("rest" if kind in WIDER else "text"), kind), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(x).alias("n"), F.when(i % 2 == 1, x).alias("found"), F.when(i % 2 == 0, F.right(x, F.lit(BEFORE_CHARS))).alias("before")))

    # Texts without a match keep the first piece of one kind only.
    found = texts.select("row", "id", F.explode(F.concat(*(parts(k) for k in (*KINDS, *WIDER)))).alias("p")).select("row", "id", "p.*")
    order = Window.partitionBy("row", "kind").orderBy("i")
    spans = found.repartition("row").select(
        "row", "id", "kind", "i", "n", "found", F.lag("before").over(order).alias("before"),
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("stop"))
    votes = F.lit(0)
    for kind in (*KINDS, *WIDER):
        votes = F.when(F.col("kind") == kind, _votes(kind, F.col("found"), F.col("before"))).otherwise(votes)
    return materialize(spans.where("i % 2 = 1 or (i = 0 and kind = 'email')").select(
        "row", "id", F.when(F.col("i") > 0, F.col("kind")).alias("kind"), (F.col("stop") - F.col("n")).alias("start"), "stop", F.when(F.col("i") > 0, votes).alias("votes")))


def train(found: DataFrame) -> SpanClassifier:
    """Fit on the vote patterns of all ``candidates``."""
    counts = found.where("kind is not null").groupBy("kind", "votes").count().collect()  # at most 96 rows
    return fit_classifier([(r[0], r[1], r[2]) for r in counts])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans).

    The counts and ``base_sha256`` cover the spans that pass their kind's check, ``spans`` also those that the span
    classifier adds. Spans are written kind:start:stop, in order, joined with commas. A null text counts as empty, null
    ids stay, and repeated rows are reported once each.
    """
    found = candidates(docs, id_col, text_col)
    model = train(found)
    accepted = F.lit(False)
    rank = F.lit(0)
    name = F.col("kind")
    for i, kind in enumerate((*KINDS, *WIDER)):
        name = F.when(F.col("kind") == kind, WIDER.get(kind, kind)).otherwise(name)
        accepted = F.when(F.col("kind") == kind, model.accepts(kind, F.col("votes"))).otherwise(accepted)
        rank = F.when(F.col("kind") == kind, i).otherwise(rank)
    base = (F.col("votes").bitwiseAND(1) == 1) & F.col("kind").isin(*KINDS)
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", name, "start", "stop").alias("text"))
    joined = lambda name: F.concat_ws(",", F.transform(F.array_sort(name), lambda x: x["text"]))
    rows = found.groupBy("row", "id").agg(
        *(F.count(F.when(base & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS),
        F.collect_list(F.when(base, span)).alias("sure"), F.collect_list(F.when(accepted, span)).alias("every"))
    return rows.select(F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), F.sha2(joined("sure"), 256).alias("base_sha256"), joined("every").alias("spans"))


def _masked(kind: str, cut: Column, model: SpanClassifier):
    def masked(piece: Column, i: Column) -> Column:
        votes = _votes(kind, piece, F.right(F.get(cut, i - 1), F.lit(BEFORE_CHARS)))
        return F.when((i % 2 == 1) & model.accepts(kind, votes), f"[{WIDER.get(kind, kind).upper()}]").otherwise(piece)
    return masked


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets; a null text stays null."""
    model = train(candidates(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id"))
    names = docs.columns
    cut = max(names, key=len) + "_pieces"
    for kind in (*KINDS, *WIDER):
        docs = docs.withColumn(cut, pieces(F.col(text_col), kind))
        masked = F.array_join(F.transform(cut, _masked(kind, F.col(cut), model)), "")
        docs = docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked))
    return docs.select(names)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
