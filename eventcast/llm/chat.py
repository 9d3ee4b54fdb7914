"""Chat formatting: rebuild conversations from their event log and render them for training.

A log holds messages as they happened: text that streams in as deltas, edits
that replace a message's text, and regenerations that start it anew. The log is
partitioned by conversation and read in sequence; what came before a message's
last edit or regeneration is void. Rendering marks turns with control strings
and escapes those that occur inside texts, so that reading back gives the same
turns. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, each cut after its first character. Backslashes
#: in the cut are what escaping adds one to and unescaping takes one from.
CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with a backslash inside everything that reads as a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def escaped_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def final_messages(log: DataFrame) -> DataFrame:
    """(conversation, message, role, text) from a log (conversation, message, seq, kind, role, text).

    ``kind`` is delta, edit or regenerate. Messages are numbered in the order of
    the conversation. A null text adds nothing, a null role leaves the role as
    it is, and other kinds and events without a conversation or message are
    ignored. Repeated events with one sequence number count once each.
    """
    events = log.where("conversation IS NOT NULL AND message IS NOT NULL AND kind IN ('delta', 'edit', 'regenerate')")
    by_conversation = events.select("conversation", "message", "seq", "kind", "role", "text").repartition("conversation")
    whole = Window.partitionBy("conversation", "message")
    valid = by_conversation.withColumn("reset", F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(whole))
    part = F.when(
        F.col("reset").isNull() | (F.col("seq") > F.col("reset")) | ((F.col("seq") == F.col("reset")) & (F.col("kind") != "delta")),
        F.struct("seq", F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text")),
    )
    return valid.groupBy("conversation", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda p: p.text), "").alias("text"),
    )


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conversation, formatted, loss_spans): one text per conversation and the spans that training learns from.

    Takes (conversation, message, role, text). A null role or text is empty.
    Spans count code points of the formatted text, end exclusive, and hold the
    text of each message with the trained role.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "message",
        F.concat(F.lit(START), escaped_role(role), F.lit("\n")).alias("head"),
        escaped(text).alias("body"),
        (role == trained_role).alias("trained"),
    )
    turns = messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    ends = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda state, t: F.struct(
            (state.at + F.length(t.head) + F.length(t.body) + len(END)).alias("at"),
            F.when(
                t.trained,
                F.concat(state.spans, F.array(F.struct(
                    (state.at + F.length(t.head)).alias("start"),
                    (state.at + F.length(t.head) + F.length(t.body)).alias("end"),
                ))),
            ).otherwise(state.spans).alias("spans"),
        ),
    )
    return turns.select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        ends["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    ))


def trained_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss spans, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s.start + 1, s.end - s.start))), "")


def conversation_report(log: DataFrame) -> DataFrame:
    """Turns, trained text and size of every conversation in a log, read back from its formatted text."""
    formatted = format_conversations(final_messages(log))
    turns = formatted.withColumns({"turns": read_turns(F.col("formatted")), "loss": trained_text(F.col("formatted"), F.col("loss_spans"))})
    return turns.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
