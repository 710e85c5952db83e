"""Chats folded from event logs. All turns and logs here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm.chats import chat_digests, escape, final_turns, format_chats, read_learnt, read_turns, unescape

SCHEMA = "conv_id bigint, seq bigint, kind string, turn bigint, role string, text string, cut string, part string"


def log(spark, events):
    return spark.createDataFrame([(*e, "x", None) for e in events], SCHEMA)


def fold(events):
    """The same rules applied to one event after the other."""
    turns: dict = {}
    for conv, _, kind, turn, role, text in sorted(set(events), key=lambda e: (e[0], e[1])):
        if kind == "regenerate":
            for key in [k for k in turns if k[0] == conv and k[1] > turn]:
                del turns[key]
        old_role, old_text = turns.get((conv, turn), ("", ""))
        turns[conv, turn] = role or old_role, old_text + (text or "") if kind == "delta" else text or ""
    return sorted((*k, *v) for k, v in turns.items())


def test_edits_and_new_answers(spark):
    events = [(1, 1, "message", 0, "user", "helo"), (1, 2, "edit", 0, None, "hello"), (1, 3, "message", 1, "assistant", ""),
              (1, 4, "delta", 1, None, "Hi the"), (1, 5, "message", 2, "user", "what?"), (1, 6, "regenerate", 1, None, None),
              (1, 7, "delta", 1, None, "Good "), (1, 8, "delta", 1, None, "day"), (1, 8, "delta", 1, None, "day"), (1, 9, "typing", 1, None, "..."),
              (1, 10, "delta", None, None, "lost")]
    assert sorted(map(tuple, final_turns(log(spark, events)).collect())) == [(1, 0, "user", "hello"), (1, 1, "assistant", "Good day")]


def test_equals_a_fold_event_by_event(spark):
    rng = random.Random(8)
    events = [(rng.randrange(12), seq, rng.choice(["message", "delta", "delta", "edit", "regenerate"]), rng.randrange(5),
               rng.choice([None, None, "user", "assistant"]), rng.choice([None, "", "a", "bc ", "é"])) for seq in range(1500)]
    again = rng.sample(events, 200)
    found = final_turns(log(spark, events + again).repartition(7)).collect()
    assert sorted(map(tuple, found)) == fold(events)


def test_any_text_comes_back(spark):
    rng = random.Random(2)
    texts = ["", "\n", "</turn>\n", "<turn user>\n", "<\\turn", "<\\\\/turn>", "\\</turn>", "x" * 100_000, "$1 \\$1"]
    texts += ["".join(rng.choices(["<", "/", "\\", "turn", ">", "\n", " ", "é"], k=12)) for _ in range(400)]
    kept = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("inside"))
    assert kept.where(F.col("inside").contains("<turn") | F.col("inside").contains("</turn")).count() == 0
    assert kept.where(unescape(F.col("inside")) != F.col("text")).count() == 0

    roles = ["assistant", "user", "odd role>\n<turn x", ""]
    said = [(n // 7, n, "message", n, roles[n % 4], t) for n, t in enumerate(texts)]
    chats = format_chats(log(spark, said)).select("conv_id", read_turns(F.col("text")).alias("turns"), read_learnt(F.col("text"), F.col("loss")).alias("learnt"))
    for row in chats.collect():
        own = [(e[4], e[5]) for e in said if e[0] == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learnt == [t for r, t in own if r == "assistant"]


def test_digests(spark):
    events = [(5, 1, "message", 0, "user", "é </turn>"), (5, 2, "message", 1, "assistant", "<turn"), (5, 3, "message", 2, "assistant", "ok"), (None, 1, "message", 0, None, None)]
    rows = {r.conv_id: r for r in chat_digests(format_chats(log(spark, events))).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(rows[5])[1:5] == (3, digest("user\né </turn>\nassistant\n<turn\nassistant\nok\n"), 7, digest("<turnok"))
    assert tuple(rows[None])[1:5] == (1, digest("\n\n"), 0, digest(""))


def test_empty_log(spark):
    assert format_chats(log(spark, [])).collect() == []


def test_plan_has_no_python(spark):
    plan = format_chats(log(spark, [(1, 1, "message", 0, "user", "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
