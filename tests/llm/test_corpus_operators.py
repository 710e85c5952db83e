"""Corpus operators against brute force, exact round trips and small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import rans
from tidemark.llm.embedding_links import embedding_links
from tidemark.llm.licenses import find_licenses
from tidemark.llm.near_duplicates import choose_bands, drop_near_duplicates, near_duplicates
from tidemark.llm.packing import pack, pack_documents
from tidemark.llm.personal_data import find_personal_data, mask_personal_data
from tidemark.llm.phrase_index import build_index, contamination, search
from tidemark.llm.quality import score_quality
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.token_ids import WordTableTokenizer, tokenizer_path
from tidemark.llm.toxicity import drop_toxic, fit, score_toxicity
from tidemark.session import scratch_dir

SCHEMA = "doc_id bigint, text string, id string, component string"
WORDS = [f"w{i}x" for i in range(200)]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with two columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


ODD = [(None, "no id at all"), (901, None), (902, ""), (903, " \n\t "), (904, "é"), (905, "a" * 50_000), (906, prose(6, 30_000)), (907, "same"), (908, "same")]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_table_gives_the_tokenizers_ids(name):
    rng = random.Random(1)
    texts = ["", " ", "  a", "a \n b ", "x<|endoftext|> y", "it's  a\tb", "Ünï. Çode, ñ", "ΑΣ é", "a\xa0 b 　c", None, prose(1)]
    texts += ["".join(rng.choice(" \n\tab'st.,1é\xa0R") for _ in range(40)) for _ in range(500)]
    ids, first = WordTableTokenizer(tokenizer_path(name)).encode(texts)
    plain = Tokenizer.from_file(tokenizer_path(name))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_coded_ids_come_back_from_any_place():
    for n in (0, 1, 33, 300_001):
        ids = np.random.default_rng(n).zipf(1.4, n).clip(0, 49_000).astype(np.uint32)
        coded = rans.Table.unpack(rans.Table.fit(ids).pack())
        block = rans.encode(ids, coded)
        assert (rans.decode(block, coded) == ids).all()
        assert (rans.decode(block, coded, n // 2, n // 2 + 10) == ids[n // 2:n // 2 + 10]).all()
    damaged = bytearray(block)
    damaged[-len(block) // 3] ^= 1
    with pytest.raises(rans.DamagedBlock):
        rans.decode(bytes(damaged), coded)


def test_token_files_return_all_documents_in_order(spark):
    docs = table(spark, [*ODD, *((i, prose(i)) for i in range(50))])
    folder, path = scratch_dir(spark, "test"), tokenizer_path("word_bpe_49k.json")
    write_token_files(docs, folder, path)
    plain, at = Tokenizer.from_file(path), 0
    found = {(r["doc_id"], r["start"]): r for r in read_token_files(spark, folder).collect()}
    for i, text, *_ in sorted(docs.collect(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        row = found[i, at]
        assert row["ids"] == ids and row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert len(found) == 59


def test_packing_holds_every_id_once_without_padding(spark):
    rng = np.random.default_rng(3)
    for sizes in (np.zeros(0, np.int64), np.array([1]), np.array([2048, 4097]), rng.integers(1, 6000, 700)):
        sequences, seen = pack(sizes), [[] for _ in sizes]
        for pieces in sequences:
            total = sum(p[2] for p in pieces)
            assert total <= 2048 and total & (total - 1) == 0
            for d, start, size in pieces:
                seen[d].append((start, start + size))
        for size, pieces in zip(sizes, seen, strict=True):
            pieces.sort()
            assert pieces[0][0] == 0 and pieces[-1][1] == size and all(a[1] == b[0] for a, b in zip(pieces, pieces[1:]))
    packed = pack_documents(table(spark, ODD), tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r["doc_id"] for r in packed} == {i for i, _ in ODD}


def test_contamination_equals_brute_force(spark):
    items = [(1, prose(1, 30)), (2, "four words are enough"), (3, ""), (4, None), (5, prose(1, 12)), (None, prose(2))]
    docs = [*ODD, (1, "x " + prose(1, 15).upper() + "! y"), (2, "So: four words, are ENOUGH four words are enough"), (3, prose(1, 9)), (4, prose(3) + " " + prose(1, 30))]
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w and i else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    found = {r["doc_id"]: r for r in contamination(table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, text in docs:
        w, hit, ids = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert tuple(found[i])[1:6] == (len(w), len(hit), len(ids), digest, bool(hit)), i


def test_near_phrases_match_with_slop(spark):
    docs, item = table(spark, [(1, "alpha beta very gamma delta"), (2, "alpha beta a b c d gamma delta")]), spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id bigint, text string")
    assert {r["id"]: r["items"] for r in search(build_index(docs), item, slop=1).collect()} == {1: [7], 2: []}


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 100).split()
    rows = [*ODD, *((i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 100, 7)), (200, " ".join(base)), (201, " ".join(base)), (300, prose(9)), (301, "two words"), (302, "Two, words!")]
    sets = {i: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset() for i, t in rows if i is not None}
    links = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, near in links.items():
        group, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - group)
            group |= new
        assert (found[i]["n_links"], found[i]["component"]) == (len(near), min(group))
    kept = drop_near_duplicates(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "component"] and kept.count() == 1 + len({r["component"] for r in found.values()} - {None})
    bands, width = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** width) ** bands >= 0.999


def test_toxicity_finds_insults_with_gaps_and_endings(spark):
    # The insults and the texts around them are made up for this test.
    toxic = [prose(i, 12) + f" you {'grobnik' if i % 2 else 'zwurfel'}{'' if i % 3 else 'er'} " + prose(i + 500, 5) for i in range(80)]
    clean = [prose(i + 1000, 10) + " you " + prose(i + 2000, 10) for i in range(200)]
    model = fit(toxic, clean)
    docs = table(spark, [(1, "you grobnik"), (2, "such a z.w.u.r.f.e.l"), (3, "grob-nikish"), (4, prose(7777)), (5, ""), (None, None), *((i, t) for i, t in ODD if i)])
    found = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert [found[i]["predicted"] for i in (1, 2, 3, 4, 5, None)] == [1, 1, 1, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert drop_toxic(docs, model).columns == docs.columns and drop_toxic(docs, model).count() == docs.count() - 3


def test_toxicity_counts_words_that_clean_texts_hold_now_and_then():
    # The insult and the texts around it are made up for this test.
    def text(seed: int, insults: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.sample([*prose(seed, 60).split(), *(f"wolgrim{rng.choice(['en', 'ach', 'ost', 'ub'])}" for _ in range(insults))], 60 + insults))

    model = fit([text(i, 3) for i in range(100)], [text(i + 1000, i % 10 == 0) for i in range(400)])
    toxic, clean = (model.score([text(i + seed, n) for i in range(50)]) >= 0.5 for seed, n in ((5000, 3), (6000, 1)))
    assert toxic.sum() >= 48 and clean.sum() <= 2


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def certain(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    # Addresses and numbers are made up for this test.
    rng = random.Random(2)
    parts = ["a", "b@", ".c", "12", "256", ".", "+", "-", " ", "(", "4111111111111111", "@x.de", "é", "\U0001f600", "\x01", "\n", "+1 (555) 010-9999"]
    rows = [*ODD, *((i, "".join(rng.choice(parts) for _ in range(30))) for i in range(400))]
    found = {r["doc_id"]: r for r in find_personal_data(table(spark, rows)).collect()}
    for i, text in rows:
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if certain(kind, m[0]))
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
        assert {s[2] for s in spans} <= set(found[i]["spans"].split(","))
    masked = mask_personal_data(table(spark, [(1, "mail me@x.org or +1 555 010 9999 now"), (2, None)]))
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["mail [EMAIL] or [PHONE] now", None]


def test_personal_data_in_other_forms(spark):
    # Addresses and numbers are made up for this test.
    texts = ["ask (212) 555-0134 now", "tel. 030 1234567", "write to jo.doe at example dot com today", "jo [at] example.org", "on 2024-01-05 we met at noon, 1234567 times", "call +1 (212) 555-0134"]
    docs = table(spark, list(enumerate(texts)))
    assert [r["text"] for r in mask_personal_data(docs).orderBy("doc_id").collect()] == ["ask [PHONE] now", "tel. [PHONE]", "write to [EMAIL] today", "[EMAIL]", texts[4], "call [PHONE]"]
    found = [(r["n_phone"], r["spans"]) for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert found == [(0, "phone:4:18"), (0, "phone:5:16"), (0, "email:9:34"), (0, "email:0:19"), (0, ""), (1, "phone:5:22")]


def test_license_notices_with_their_places(spark):
    docs = table(spark, [*ODD, (1, "one two. Released under the MIT License."), (2, "Licensed under the Apache License, Version 2.0"), (3, "a licence to chill under the sun")])
    found = {r["doc_id"]: r for r in find_licenses(docs).collect()}
    assert [found[i]["licenses"] for i in (1, 2, 3, 901, None)] == [["MIT"], ["Apache-2.0"], [], [], []]
    assert (found[1]["notices"][0]["begin"], found[1]["notices"][0]["stop"]) == (2, 7)


def test_license_relatives_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or any later version"
    bsd = "and/or other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    cases = [(gnu.format("General", 3), ["GPL-3.0"]), (gnu.format("General", 2), ["GPL-2.0"]), (gnu.format("Lesser General", "2.1"), ["LGPL-2.1"]), (gnu.format("Affero General", 3), ["AGPL-3.0"]),
             ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]), ("This work is licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
             ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["GPL-3.0"]), ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]), ("Licensed under CC BY-NC-SA 3.0.", ["CC-BY-NC-SA-3.0"]),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]), ("licensed under the MIT license", ["MIT"]), (bsd.format(""), ["BSD-2-Clause"]),
             (bsd.format("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."), ["BSD-3-Clause"])]
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(table(spark, [(i, f"{prose(i)} {text} {prose(i + 50)}") for i, (text, _) in enumerate(cases)])).collect()}
    assert [found[i] for i in range(len(cases))] == [names for _, names in cases]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 600)] + rng.normal(size=(600, 16)) * 0.1).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(600, vectors[0], 0), (601, None, 0), (602, [0.0] * 16, 0), (603, [float("nan")] * 16, 0), (604, vectors[0], None), (605, [], 0), (606, [1.0], 0)]
    found = {r["vec_id"]: r for r in embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    units = np.array([v for _, v, _ in rows[:601]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:601]])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    assert len(found) == len(rows) and linked.sum() > 2000
    assert [found[i]["n_links"] for i in range(601)] == (linked.sum(1) - 1).tolist()
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(601, 607))
    assert all(found[i]["component_id"] == found[int(np.flatnonzero(linked[i])[0])]["component_id"] for i in range(601))


def test_embeddings_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.0], 0), (3, [1.0, 2.0, 3.01], 0), (4, [3.0, -1.0], 0), (5, [3.0, -1.0], 0), (6, [3.01, -1.0], 0), (7, [3.0, -1.0], 1), (8, [5.0], 0)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == [(2, 1), (2, 1), (2, 1), (2, 4), (2, 4), (2, 4), (0, 7), (0, 8)]


def test_quality_tells_repetition_from_prose(spark):
    docs = table(spark, [*ODD, *((i, prose(i, 80)) for i in range(200)), *((i, "BUY!! " * 60) for i in range(200, 240))])
    found = {r["doc_id"]: r["predicted"] for r in score_quality(docs).collect()}
    assert sum(found[i] for i in range(200)) >= 190 and sum(found[i] for i in range(200, 240)) == 0 and found[901] == 0


def test_empty_tables_give_empty_results(spark):
    docs, path = table(spark, []), tokenizer_path("byte_bpe_50k.json")
    folder = scratch_dir(spark, "test")
    write_token_files(docs, folder, path)
    items = spark.createDataFrame([], "item_id bigint, text string")
    results = [read_token_files(spark, folder), pack_documents(docs, path), contamination(docs, items), near_duplicates(docs), find_personal_data(docs),
               find_licenses(docs), score_quality(docs), score_toxicity(docs, fit([], [])), embedding_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)
