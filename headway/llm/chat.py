"""Chat transcripts from event logs.

A log records how each message came about: pieces of text as they streamed in,
edits that replace a message, and regenerations that throw it away and start
anew.  A message is therefore the text since its last edit or regeneration, in
order of sequence number.  The log is folded per message before messages are
brought together per conversation, so only finished texts are shuffled twice.

The rendered transcript marks turns and escapes the control strings of common
chat templates wherever a text contains them, so that a text can neither end its
own turn nor open another; ``unescaped`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Control strings, their first character apart: a backslash goes between the two parts.
CONTROL_HEAD, CONTROL_TAIL = r"([<\[])", r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
#: The role whose texts are trained on.
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """A backslash more inside every control string, whether or not it already holds some."""
    return F.regexp_replace(text, CONTROL_HEAD + r"(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_HEAD + r"\\(\\*)" + CONTROL_TAIL, "$1$2$3")


def escaped_role(role: Column) -> Column:
    """A role on one line: per cent signs, line feeds and angle brackets as hexadecimal codes."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def final_messages(log: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: each message as its events leave it.

    ``log`` has ``conv_id``, ``message`` (its place in the conversation), ``seq``,
    ``kind``, ``role`` and ``text``.  ``delta`` adds text, ``edit`` replaces it and
    ``regenerate`` discards it.  Null text is empty; the role is the last one
    named.  Equal sequence numbers are taken in order of kind, then text; events
    with a null sequence number come first.
    """
    event = F.struct("seq", F.when(F.col("kind") == "regenerate", 0).when(F.col("kind") == "edit", 1).otherwise(2).alias("step"),
                     F.coalesce("text", F.lit("")).alias("text"))
    keys = ["conv_id", "message"]
    folded = log.groupBy(*keys).agg(
        F.array_sort(F.collect_list(event)).alias("events"),
        F.max_by("role", F.struct("seq", "role")).alias("role"),
    )
    resets = F.filter("events", lambda e: e["step"] < 2)
    last = F.when(F.size(resets) > 0, F.element_at(resets, -1))
    current = F.filter("events", lambda e: last.isNull() | (e >= last))
    text = F.array_join(F.transform(F.filter(current, lambda e: e["step"] > 0), lambda e: e["text"]), "")
    return folded.select(*keys, F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def transcripts(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``trained``, the spans to train on.

    A span is (start, length) in code points of ``formatted`` and covers the
    escaped text of one assistant turn.  A conversation is one row, so its whole
    text must fit one; only conversations are ever gathered, never the table.
    """
    turn = F.struct("message", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped_role(t["role"]), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained"),
    ))
    laid = turns.select("conv_id", parts.alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    walked = F.aggregate("parts", start, lambda s, p: F.struct(
        (s["at"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSE) + 1).alias("at"),
        F.when(p["trained"], F.array_append(s["spans"], F.struct(
            (s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))).otherwise(s["spans"]).alias("spans"),
    ))
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE + "\n"))), "")
    return laid.select("conv_id", formatted.alias("formatted"), walked["spans"].alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, an array of (role, text) as they were before rendering."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped_role(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
    ))


def trained_text(formatted: Column, trained: Column) -> Column:
    """The original texts under the spans, one after another."""
    return F.array_join(F.transform(trained, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_log(log: DataFrame) -> DataFrame:
    """Transcripts of a chat event log, one per conversation."""
    return transcripts(final_messages(log))
