"""Operators on pairs take an id column of any name."""

from __future__ import annotations

from tidemark.llm.embedding_links import embedding_links
from tidemark.llm.near_duplicates import near_duplicates


def test_id_column_called_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "id bigint, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs, "id").collect()) == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 3, 0, 3)]
    vectors = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [2.0, 0.01], "a"), (3, None, "a")], "id bigint, embedding array<double>, label string")
    assert sorted(tuple(r) for r in embedding_links(vectors, "id").collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
