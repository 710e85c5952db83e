"""Chats rebuilt from their event logs and rendered as training text.

A chat service logs events, not messages: answers arrive as streamed pieces, messages are edited, answers are generated
anew. The log is split by conversation, sorted by sequence number and folded into the messages that were left at the
end; these become one marked-up text with a mask of what the model should learn. All of it is Spark SQL.

Events have a conversation, a sequence number, a ``kind``, the ``turn`` they are about, and maybe a role and a text:

* ``message`` sets the text of its turn
* ``delta`` adds to it
* ``edit`` sets it anew; later turns stay
* ``regenerate`` starts the turn anew, and all later turns go

In the rendered text a turn is ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line break. Where a text itself
holds ``<turn`` or ``</turn``, with any number of backslashes behind the ``<``, it gets one backslash more there, which
reading takes away again; no other text changes. Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNT_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", r"<$1$2")


def final_turns(events: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The messages left after all ``events`` (conv_col, seq, kind, turn, role, text): (conv_col, turn, role, text).

    Rows of a conversation with the same ``seq`` are one event delivered again and count once. A turn keeps the last role
    that any of its events names; null roles and texts count as empty. Events without a known kind or without a
    turn do nothing; null conversations are one conversation.
    """
    known = events.where(F.col("kind").isin("message", "delta", "edit", "regenerate") & F.col("turn").isNotNull())
    rows = known.select(F.col(conv_col).alias("conv"), "seq", "kind", F.col("turn").cast("bigint").alias("turn"), "role", "text")
    newest = Window.partitionBy("conv").orderBy(F.desc("seq"), "kind", "turn", "role", "text")
    once = rows.withColumn("again", F.row_number().over(newest) > 1).withColumn(
        "again", F.col("again") & F.col("seq").eqNullSafe(F.lag("seq").over(newest))).where("not again")
    # Read from the newest event back: what do the later ones leave of this one?
    later = newest.rowsBetween(Window.unboundedPreceding, -1)
    cut = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    standing = once.withColumn("cut", cut).where("cut is null or turn <= cut")
    of_turn = Window.partitionBy("conv", "turn").orderBy(F.desc("seq"), "kind", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    marked = standing.withColumn("replaced", F.coalesce(F.count_if(F.col("kind") != "delta").over(of_turn) > 0, F.lit(False)))
    pieces = F.array_sort(F.collect_list(F.when(~F.col("replaced"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))))
    return marked.groupBy("conv", "turn").agg(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"), pieces.alias("pieces")).select(
        F.col("conv").alias(conv_col), "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join("pieces.text", "").alias("text"))


def render_chats(turns: DataFrame, conv_col: str = "conv_id", learnt_roles: Sequence[str] = LEARNT_ROLES) -> DataFrame:
    """One row per conversation: conv_col, ``text`` and ``loss``, the spans (start from 0, length, in code points) of all
    texts said by ``learnt_roles``. A conversation is one training text, so it has to fit into a row."""
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    parts = turns.select(F.col(conv_col).alias("conv"), "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.select("conv", "turn", "role", F.length("head").alias("skip"), F.length("body").alias("length"), F.concat("head", "body", F.lit("</turn>\n")).alias("part"))
    before = F.sum(F.length("part")).over(Window.partitionBy("conv").orderBy("turn", "role", "part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("at", F.coalesce(before, F.lit(0)))
    span = F.struct((F.col("at") + F.col("skip")).alias("start"), F.col("length").cast("bigint").alias("length"))
    whole = placed.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"),
        F.array_sort(F.collect_list(F.when(F.col("role").isin(*learnt_roles), span))).alias("loss"))
    return whole.select(F.col("conv").alias(conv_col), F.array_join("parts.part", "").alias("text"), "loss")


def format_chats(events: DataFrame, conv_col: str = "conv_id", learnt_roles: Sequence[str] = LEARNT_ROLES) -> DataFrame:
    """Event logs as training texts: ``final_turns``, then ``render_chats``."""
    return render_chats(final_turns(events, conv_col), conv_col, learnt_roles)


def read_turns(text: Column) -> Column:
    """The turns of a rendered text, as array<struct<role, text>>."""
    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"^<turn ([^>]*)>", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substring(part, F.length(role) + 9, F.length(part))).alias("text"))
    return F.transform(F.filter(F.split(text, "</turn>\n"), lambda part: part != ""), turn)


def read_learnt(text: Column, loss: Column) -> Column:
    """What is said below the mask, as array<string>."""
    return F.transform(loss, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def chat_digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What rendered chats say when they are read back: turns, learnt text and their SHA-256 digests."""
    turns, learnt = read_turns(F.col("text")), F.array_join(read_learnt(F.col("text"), F.col("loss")), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(conv_col, "text", turns.alias("turns"), learnt.alias("learnt")).select(
        conv_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
