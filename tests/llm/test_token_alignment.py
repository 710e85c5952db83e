"""Aligned tokens against tokenizing each text alone and comparing byte ranges one by one."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.token_alignment import align, align_documents, group_text, vocabulary_links, write_alignment
from tidemark.llm.token_ids import BYTE_UNITS, tokenizer_path
from tidemark.session import scratch_dir

A_PATH, B_PATH = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCHEMA = "doc_id bigint, text string, n bigint, text_key string"
TEXTS = [None, "", " ", "Hello, world. Hello again", "Hello, world. Hello again", " two  blanks\n and\tmore ", "it's <|endoftext|> here </s> <0x41>",
         "a ▁ piece sign", "Grüße, 東京! Ça va? 😀", "don't\xa0split　here", "x" * 3_000, "the end " * 500, "unseen \x00 \x1c byte"]


def expected(texts):
    """By text: (ids of A, ids of B, number of groups, linked id pairs, groups as text), or None."""
    a_tokenizer, b_tokenizer = Tokenizer.from_file(tokenizer_path(A_PATH)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(B_PATH))
    a_tokenizer.encode_special_tokens = True
    back = {BYTE_UNITS.get(b, chr(b)): b for b in range(256)}
    found = {}
    for text in filter(None, set(texts)):
        a, b = a_tokenizer.encode(" " + text, add_special_tokens=False), b_tokenizer.encode(text)
        a_bytes = [bytes(back[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_tokenizer.id_to_piece, b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        owner_a, owner_b = ([n for n, part in enumerate(parts) for _ in part] for parts in (a_bytes, b_bytes))
        links = [(a.ids[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups = [([], [])]
        for at in range(len(owner_a)):
            last = at + 1 == len(owner_a)
            a_ends, b_ends = last or owner_a[at + 1] != owner_a[at], last or owner_b[at + 1] != owner_b[at]
            if a_ends:
                groups[-1][0].append(str(a.ids[owner_a[at]]))
            if b_ends:
                groups[-1][1].append(str(b[owner_b[at]]))
            if a_ends and b_ends and not last:
                groups.append(([], []))
        found[text] = a.ids, b, len(groups), links, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
    return found


def test_align_links_overlaps_and_cuts_at_common_ends():
    links, groups = align([1, 2, 3], [2, 3, 1], [7, 8, 9], [1, 4, 1])
    assert links == [(1, 7), (1, 8), (2, 8), (3, 9)]
    assert group_text(groups) == "1,2|7,8;3|9"
    assert align([], [], [], []) == ([], [])


def test_documents_equal_plain_tokenizing(spark):
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(TEXTS)] + [(3, "again", 0, "")], SCHEMA)
    rows = align_documents(docs, tokenizer_path(A_PATH), tokenizer_path(B_PATH)).collect()
    texts = [*TEXTS, "again"]
    found = expected(texts)
    assert "a ▁ piece sign" not in found and len(found) >= 9
    count = Counter(pair for t in texts if t in found for pair in set(found[t][3]))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for i, text in zip([*range(len(TEXTS)), 3], texts):
        if text not in found:
            want.append((i, 0, 0, 0, 0, 0, 0, "", ""))
            continue
        a, b, n_groups, links, groups = found[text]
        want.append((i, len(a), len(b), n_groups, len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links),
                     hashlib.sha256(groups.encode()).hexdigest(), groups))
    assert sorted(map(tuple, rows)) == sorted(want)


def test_copies_are_aligned_once_and_count_each(spark):
    docs = spark.createDataFrame([("same text",)] * 40 + [("same",)], "text string").repartition(4)
    blocks = write_alignment(docs, scratch_dir(spark, "test-alignment"), tokenizer_path(A_PATH), tokenizer_path(B_PATH))
    assert blocks.selectExpr("sum(size(texts))").first()[0] == 2
    assert {r.n_docs for r in vocabulary_links(blocks).collect()} == {41, 40}


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], SCHEMA), tokenizer_path(A_PATH), tokenizer_path(B_PATH)).collect() == []
