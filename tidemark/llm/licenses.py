"""License notices in texts: MinHash bands over overlapping windows find templates, exact containment confirms them.

Texts and templates are cut into windows of five words, one starting at each word. A window's word pairs give a few
minimum hashes; windows that agree in one band of them point to a template and a place. The template counts as found
there if the text holds enough of its word pairs, and all pairs of the words that tell the license from its relatives:
these stand in braces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Words, mix, slices, utf8

WINDOW_WORDS = 5
BANDS, ROWS = 8, 2  # a window that shares three of five word pairs with a template's is found with a chance of 0.93
CONTAINED = 0.8
SLACK_WORDS = 3
QUICK_BITS = 20
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
CC_KINDS = {"BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"], "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
            "BY-NC": ["Attribution-NonCommercial"], "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
            "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"]}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu(name: str, version: str) -> list[str]:
    """The notices of a GNU license and the head of its full text."""
    license, number = f"{{{name}}}", version.removesuffix(".0")
    return [f"This work is licensed under the {license}, {{version {number}}}", f"under the {license}, {{version {number}}}", f"under the {license} {{v{number}}}",
            f"the {license} as published by the Free Software Foundation, either {{version {number}}}",
            f"the {license} as published by the Free Software Foundation; {{version {number}}} of the License", f"{license} {{Version {number}}}"]


def _named(*names: str) -> list[str]:
    """Short notices that give a license's name."""
    return [f"{verb} under {{the {name} License}}" for name in names for verb in ("Released", "Licensed", "Distributed", "Available")] + [f"under the terms of {{the {name} License}}" for name in names]


# Usual wordings of license notices, and passages that only the full text of a license holds.
TEMPLATES = {
    "MIT": [*_named("MIT"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}", "{Apache License Version 2.0}, January 2004"],
    **{f"{short}-{version}": _gnu(name, version) for short, name in GNU.items() for version in GNU_VERSIONS[short]},
    **{f"CC-{kind}-{version}": [f"Licensed under {{CC {kind} {version}}}", *(f"{{Creative Commons {name} {version}}}" for name in names)]
       for kind, names in CC_KINDS.items() for version in CC_VERSIONS},
    "CC0-1.0": ["{CC0 1.0 Universal} Public Domain Dedication"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-2-Clause": [*_named("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"), "and/or other materials provided with the {distribution. This software} is provided by"],
    "BSD-3-Clause": [*_named("BSD 3-Clause", "3-Clause BSD", "New BSD"), "nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "BSD-4-Clause": [*_named("BSD 4-Clause", "4-Clause BSD"), "All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}", "{Mozilla Public License Version 2.0}"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def _pairs(words: Words) -> np.ndarray:
    """A hash of each word with the next one."""
    return mix(words.hash[:-1] * np.uint64(0x9E3779B97F4A7C15) + words.hash[1:])


def _bands(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Band hashes of the windows that start at each word pair."""
    factors = np.random.default_rng(23).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(pairs) - WINDOW_WORDS + 2
    for band in range(BANDS):
        joined = np.full(max(0, n), band, np.uint64)
        for factor in factors[band * ROWS:(band + 1) * ROWS]:
            h = pairs * factor
            two = np.minimum(h[:-1], h[1:])
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + (np.minimum(two[:n], two[2:2 + n]) >> np.uint64(5))
        yield joined ^ (joined >> np.uint64(32))


class LicenseFinder:
    """The bands of all templates' windows, the templates' word pairs and those of them that must not miss."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        texts = [t for group in templates.values() for t in group]
        self.pairs, self.needed, entries = [], [], []
        for number, text in enumerate(texts):
            words = Words(*utf8(pa.array([text])))
            if len(words.hash) < WINDOW_WORDS:
                raise ValueError(f"a template needs {WINDOW_WORDS} words or more: {text!r}")
            self.pairs.append(_pairs(words))
            self.needed.append(np.concatenate([np.zeros(0, np.uint64), *(_pairs(Words(*utf8(pa.array([t])))) for t in re.findall(r"\{(.*?)\}", text))]))
            for band in _bands(self.pairs[-1]):
                entries += [(int(h), number, at) for at, h in enumerate(band)]
        entries.sort()
        self.hashes = np.array([e[0] for e in entries], np.uint64)
        self.entries = np.array([e[1:] for e in entries], np.int64)
        self.quick = np.zeros(1 << QUICK_BITS, bool)
        self.quick[(self.hashes & np.uint64((1 << QUICK_BITS) - 1)).astype(np.int64)] = True

    def find(self, words: Words) -> list[tuple[int, int, int, int, float]]:
        """(text, template, first word, last word + 1, share of the template's pairs) of every notice."""
        pairs, seen = _pairs(words) if len(words.hash) > 1 else np.zeros(0, np.uint64), set()
        for band in _bands(pairs) if len(pairs) >= WINDOW_WORDS - 1 else ():
            at = np.flatnonzero(self.quick[(band & np.uint64((1 << QUICK_BITS) - 1)).astype(np.int64)])
            low, high = np.searchsorted(self.hashes, band[at], "left"), np.searchsorted(self.hashes, band[at], "right")
            for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
                seen.update((place - int(offset), int(number)) for number, offset in self.entries[a:b])
        found = []
        for start, number in sorted(seen):
            template = self.pairs[number]
            doc = words.doc[min(max(start, 0) + (0 if start >= 0 else -start), len(words.doc) - 1)]
            middle = min(max(start + len(template) // 2, 0), len(words.doc) - 1)
            doc = words.doc[middle]
            low = max(start - SLACK_WORDS, int(words.first[doc]))
            high = min(start + len(template) + SLACK_WORDS, int(words.first[doc + 1]) - 1)
            inside = np.flatnonzero(np.isin(pairs[low:high], template))
            share = len(np.unique(pairs[low:high][inside])) / len(np.unique(template))
            if share >= CONTAINED and np.isin(self.needed[number], pairs[low:high]).all():
                found.append((int(doc), number, int(low + inside[0] - words.first[doc]), int(low + inside[-1] + 2 - words.first[doc]), share))
        return sorted(set(found))


def _scan(finder: LicenseFinder):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, notices = Words(*utf8(part.column("text"))), [{} for _ in range(part.num_rows)]
                for doc, number, begin, stop, share in finder.find(words):
                    # Of wordings that overlap, the one with the larger share stays.
                    notices[doc].setdefault((begin, stop), []).append((share, finder.names[number]))
                rows = []
                for spans in notices:
                    best = []
                    for (begin, stop), names in sorted(spans.items(), key=lambda s: (-max(s[1])[0], s[0])):
                        top = max(names)[0]
                        if all(stop <= b["begin"] or begin >= b["stop"] for b in best):
                            best += [{"license": name, "begin": begin, "stop": stop, "share": share} for share, name in sorted(set(names)) if share == top]
                    rows.append(sorted(best, key=lambda b: (b["begin"], b["license"])))
                kind = pa.list_(pa.struct([("license", pa.string()), ("begin", pa.int64()), ("stop", pa.int64()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, kind)], ["id", "notices"])
    return scan


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: (id_col, licenses, n_notices, notices).

    ``notices`` are the places (word numbers) of license notices with the share of the template's word pairs found there,
    ``licenses`` their different names. Texts without a notice, null ones too, have empty lists.
    """
    finder = LicenseFinder(templates or TEMPLATES)
    found = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(finder), "id bigint, notices array<struct<license:string,begin:bigint,stop:bigint,share:double>>")
    return found.select(F.col("id").alias(id_col), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), F.size("notices").alias("n_notices"), "notices")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
