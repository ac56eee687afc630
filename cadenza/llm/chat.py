"""Chat formatting from event logs.

A conversation is stored as events: streamed pieces of messages, edits that replace a message's text and
regenerations that start it anew.  Folding the events in their order gives the final messages, which a
template with turn marks renders into one training text.  Marks inside messages are escaped reversibly,
so the rendered text can be read back exactly and no message can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Add a backslash inside each ``<|``, ``<\\|``, ...; no turn mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take back what :func:`escape` did."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``message``, ``role``, ``text``) of an event log.

    Events have ``conv_id``, ``seq`` (their order), ``message`` (its place in the conversation), ``kind``,
    ``role`` and ``text``.  ``delta`` appends its text, ``edit`` replaces all so far by its text and
    ``regenerate`` discards all so far; other kinds and null texts add nothing.  Re-delivered events (equal
    in ``seq``) count once.  A message's role is that of its latest event that has one.
    """
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    adds = F.col("kind").isin("delta", "edit") & F.col("text").isNotNull()
    pieces = F.array_sort(F.collect_set(F.when(adds, F.struct("seq", "text"))))
    folded = events.groupBy("conv_id", "message").agg(
        F.max_by(F.col("role"), F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"), resets.alias("reset"), pieces.alias("pieces"))
    live = F.filter("pieces", lambda p: F.col("reset").isNull() | (p["seq"] >= F.col("reset")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``formatted``, its messages in order between turn marks.

    Null roles and texts count as empty.  Roles are URL-encoded, which leaves ordinary names as they are.
    """
    turn = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"),
                    escape(F.coalesce("text", F.lit(""))), F.lit(f"{END}\n"))
    turns = F.array_sort(F.collect_list(F.struct("message", turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"))


def turns_of(formatted: Column) -> Column:
    """Read a rendered conversation back: an array of (``role``, ``text``)."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.regexp_replace(p, r"\A[^\n]*\n", ""), END, 1)).alias("text")))


def loss_text(formatted: Column, role: str = "assistant") -> Column:
    """All text that training predicts: that of ``role``'s turns, in order."""
    return F.array_join(F.transform(F.filter(turns_of(formatted), lambda t: t["role"] == role), lambda t: t["text"]), "")
