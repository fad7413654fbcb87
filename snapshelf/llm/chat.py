"""Rebuild chats from their event log and render them for training.

The log holds what a chat service streams: pieces of a message, edits that
replace it and regenerations that start it afresh.  Events are folded by message
and then by conversation; everything is built-in DataFrame work.

The rendered form of a message is::

    <turn>role
    text
    </turn>

A ``<turn`` or ``</turn`` inside a text gets a backslash before it, which reading back takes
away again, so no text can open or close a turn and every text can be read back exactly.  ``loss`` lists the character ranges of the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Role whose texts a model learns to write.
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?turn)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(</?turn)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``message``, ``role``, ``text``) of an event log.

    ``events`` has ``conv_id``, ``message`` (the number of the message in its
    conversation), ``seq`` (the order of events), ``kind``, ``role`` and ``text``.
    A ``delta`` adds its text, an ``edit`` replaces what came before and a
    ``regenerate`` drops it.  An event delivered twice (same ``seq`` of a message)
    counts once: the greater of its versions.  A null text adds nothing; the last
    role given holds, and a message without one has the role ''.
    """
    event = F.struct("seq", "kind", "role", "text")
    once = events.groupBy("conv_id", "message", "seq").agg(F.max(event).alias("e")).select("conv_id", "message", "e.*")
    kept = (once.groupBy("conv_id", "message")
            .agg(F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("start"),
                 F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
                 F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("pieces")))
    live = F.filter("pieces", lambda p: F.col("start").isNull() | (p["seq"] >= F.col("start")))
    return kept.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                       F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss`` (start and length of each span, from 1).

    Messages are ordered by ``message``, then by role and text.  Line ends and
    backslashes of a role are escaped, so that it fills one line.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    parts = messages.select("conv_id", "message", F.concat(F.lit("<turn>"), role, F.lit("\n")).alias("head"),
                            escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == ASSISTANT).alias("learn"))
    turn = F.concat("head", "body", F.lit("\n</turn>\n"))
    order = Window.partitionBy("conv_id").orderBy("message", "head", "body").rowsBetween(Window.unboundedPreceding, 0)
    placed = (parts.withColumns({"turn": turn, "place": F.row_number().over(order)})
              .withColumn("end", F.sum(F.length("turn")).over(order)))
    span = F.struct((F.col("end") - F.length("turn") + F.length("head") + 1).cast("int").alias("start"),
                    F.length("body").alias("length"))
    return (placed.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"),
                 F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), "loss"))


def read_back(formatted: Column) -> Column:
    """Messages of a rendered conversation, as an array of ``role`` and ``text``."""
    pattern = F.lit(r"(?s)<turn>([^\n]*)\n(.*?)\n</turn>\n")
    plain = lambda r: F.replace(F.regexp_replace(r, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), F.lit("\\\\"), F.lit("\\"))
    return F.arrays_zip(F.transform(F.regexp_extract_all(formatted, pattern, 1), plain).alias("role"),
                        F.transform(F.regexp_extract_all(formatted, pattern, 2), unescape).alias("text"))


def learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss ranges, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
