"""Source comparisons against sums over every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tidemark.llm import source_divergence as S

SCHEMA = "text string, lang string, source string, term string, n string, g string"


def expected(rows, least_docs=3, most_terms=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        counts[lang, source].update(terms)
        docs[lang].update(terms.keys())
    out = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own, sources = shares(counts[lang, source]), [s for at, s in counts if at == lang]
        of_lang = shares(sum((counts[lang, s] for s in sources), Counter()))
        pairs = []
        for other in sources:
            if other != source:
                q = shares(counts[lang, other])
                pairs.append((-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
        terms = [(-((own[t] - of_lang[t]) ** 2 // of_lang[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > of_lang[t]]
        out += [(lang, source, "pair", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(pairs), 1)]
        out += [(lang, source, "term", item, -value, rank) for rank, (value, _, item) in enumerate(sorted(terms)[:most_terms], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{c}{d}" for c in "abcdefgh" for d in "ijklmnop"] + ["Übung", "übung", "ÉTÉ", "x-y", "a1b"]
    rows = [(" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(1, 60))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]))
            for _ in range(120)]
    rows += [rows[0]] * 30 + [(rows[0][0], "de", "s9")] * 3
    return rows + [(None, "en", "s1"), ("", "en", "no terms"), ("12 34", "xx", "alone"), (None, None, None), ("long " * 20_000, "fr", "a"), ("b", "fr", "b")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


def test_equals_the_plain_sums(spark):
    rows = made_up_rows()
    assert sorted(map(tuple, S.source_divergence(table(spark, rows)).collect())) == expected(rows)
    few = S.source_divergence(table(spark, rows).repartition(5), most_terms=3, least_docs=1)
    assert sorted(map(tuple, few.collect())) == expected(rows, 1, 3)


def test_small_batches_and_parts_give_the_same(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(S, "PAIR_ROWS", 5)
    counts = S._TermCounts({("en", "s"): 0, ("en", "t"): 1}, np.zeros(2, np.int64))
    parts = []
    for text in ("a b a", "b c", "A é"):
        counts.add(pa.RecordBatch.from_pylist([{"text": text, "lang": "en", "sources": [{"source": "s", "copies": 2}, {"source": "t", "copies": 1}]}]))
        parts.append(counts.take())
    merged = pa.Table.from_batches(parts).sort_by("term").to_batches(max_chunksize=1)
    found = {}
    for row in (r for batch in S._merge_terms(3)(iter(merged)) for r in batch.to_pylist()):
        found[row["term"].decode()] = row["docs"], np.frombuffer(row["uses"], S.USE).tolist()
    assert found == {"a": (6, [(0, 6), (1, 3)]), "b": (6, [(0, 4), (1, 2)]), "c": (3, [(0, 2), (1, 1)]), "é": (3, [(0, 2), (1, 1)])}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(tuple, S.source_divergence(table(spark, rows)).collect())) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shares_are_exact_for_very_large_counts():
    n, size = np.array([7_000_000_000_000, 0, 89_999_999_999_999]), np.array([90_000_000_012_346] * 3)
    assert S.share(n, size).tolist() == [1 + 10**9 * (int(x) + 1) // int(d) for x, d in zip(n, size)]


def test_empty_table(spark):
    assert S.source_divergence(table(spark, []).limit(0)).collect() == []
