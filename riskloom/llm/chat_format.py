"""Conversations as training examples, one for each assistant turn.

An example holds all turns up to a reply, and only that reply is trainable.
Turns are framed by ``<|im_start|>role`` and ``<|im_end|>``.  Inside roles and
texts, ``<`` followed by any backslashes and ``|`` gets one more backslash, so
no text can imitate a frame, and taking one away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, last_turn, text, loss_start, loss_length``: one row per assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, null turns come first, and rows with the same turn
    follow in the order of role and text.  ``last_turn`` counts the turns in
    the example.  The reply is the ``loss_length`` characters after the first
    ``loss_start``.  A conversation that doesn't end in a reply has one more
    example with all its turns and nothing to train on (length null).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    row = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    framed = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    ends = F.expr("filter(sequence(1, size(turns)), i -> i = size(turns) or turns[i - 1].role = 'assistant')")
    rows = talks.select("conv_id", "turns", framed.alias("framed"), F.explode(ends).alias("last_turn"))
    last = F.get("turns", F.col("last_turn") - 1)
    before = F.array_join(F.slice("framed", F.lit(1), F.col("last_turn") - 1), "")
    return rows.select("conv_id", "last_turn", before.alias("before"), last.alias("last")).select(
        "conv_id", "last_turn", F.concat("before", "last.head", "last.body", F.lit(END)).alias("text"),
        (F.length("before") + F.length("last.head")).alias("loss_start"),
        F.when(F.col("last.role") == "assistant", F.length("last.body")).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``(role, text)``."""
    def turn(framed: Column) -> Column:
        own = F.substring(framed, F.lit(len(START) + 1), F.length(framed))
        role = F.substring_index(own, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
                        unescape(F.substring(own, F.length(role) + 2, F.length(own))).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != ""), turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts alone.

    Per ``conv_id``: number and digest of the turns, characters and digest of
    all trainable text in order, and the characters of all examples together.
    """
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    talks = examples.withColumn("reply", reply).groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("whole"),
        F.array_sort(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("last_turn", "reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    talks = talks.withColumn("turns", read_turns(F.col("whole"))).withColumn("loss", F.array_join("replies.reply", ""))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
