"""Repeated passages and suffix arrays against brute force on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.suffix_array import suffix_array


def test_suffixes_come_in_order():
    rng = random.Random(1)
    for _ in range(3000):
        letters = rng.choice([1, 2, 3, 5])
        text = bytes(97 + rng.randrange(letters) for _ in range(rng.randrange(40)))
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(rows, width):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1 if doc is not None else 0):
            string = data[i:i + width]
            first[string] = min(first.get(string, doc), doc)
    result = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - width + 1 if doc is not None else 0):
            if first[data[i:i + width]] < doc:
                gone.update(range(i, i + width))
        spans = [[i, i + 1] for i in sorted(gone) if i - 1 not in gone]
        for span in spans:
            while span[1] in gone:
                span[1] += 1
        result.append((doc, len(data), [tuple(s) for s in spans], bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(result, key=repr)


def made_up_documents():
    rng = random.Random(3)
    words = [f"w{i}x" for i in range(60)] + ["é", "ß日本"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passages, line = [prose(30) for _ in range(5)], "the same line of forty-five bytes in all texts"
    rows = [(i, f"{prose(rng.randrange(30))}{rng.choice(passages)[rng.randrange(40):]}{prose(8)}{line}{prose(9)}") for i in range(120)]
    rows += [(200 + i, rows[7][1]) for i in range(40)] + [(300, "a" * 3000), (301, "b" + "a" * 700), (302, "ab" * 400), (303, "ab" * 90)]
    rows += [(304, None), (305, ""), (306, "short"), (None, rows[7][1]), (None, None), (7, rows[8][1]), (7, rows[7][1]), (-4, rows[9][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowded", [20_000, 30, 0])
def test_repeated_strings_go_as_in_brute_force(spark, crowded):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id bigint, text string, id string, block int").repartition(7)
    found = remove_repeated_passages(docs, crowded=crowded).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found), key=repr) == brute_force(rows, 50)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
