r"""Formatting conversations as training examples, one for each assistant turn.

An example holds every turn up to and including its reply, and only that reply is trainable.
A turn is written as ``<|turn|>role<|text|>text</s>``. Control strings inside roles and texts
get a backslash after their opening (``<|`` becomes ``<\|``, ``</s>`` becomes ``</\s>``, and
one that already has backslashes gets one more), so formatted text can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"

# Openings of the strings that chat templates treat as control strings, by what follows them.
_OPENING = r"(<(?=\\{%s}\|)|</?(?=\\{%s}s>)|\[/?(?=\\{%s}INST\]))"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, _OPENING % (("0,",) * 3), r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _OPENING % (("1,",) * 3) + r"\\", "$1")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per example: conversation id, ``target``, ``formatted``, ``loss_start``, ``loss_length``.

    ``target`` is the reply's place from 1, and the loss range is the reply's escaped text in
    code points. Turns after the last reply, or all of a conversation without one, come as a
    last example in which nothing is trainable, so every turn is in the output. Turns are
    ordered by number, role and text, which settles ties; repeated rows are repeated turns.
    Null roles and texts are empty, and rows without a conversation id are one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col(conv_col).alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    is_target = lambda i: (F.col("turns")[i - 1]["role"] == "assistant") | (i == F.size("turns"))
    written = whole.select(
        "conversation",
        F.filter(places, is_target).alias("targets"),
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    examples = written.select("conversation", "turns", F.explode("targets").alias("target"))
    last = F.col("turns")[F.col("target") - 1]
    before = F.transform(
        F.slice("turns", F.lit(1), F.col("target") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))
    )
    context = F.concat(F.array_join(before, ""), last["head"])
    return examples.select(
        F.col("conversation"), "target", context.alias("context"), last["body"].alias("body"), last["reply"].alias("reply")
    ).select(
        F.col("conversation").alias(conv_col),
        "target",
        F.concat("context", "body", F.lit(END)).alias("formatted"),
        F.length("context").alias("loss_start"),
        F.when(F.col("reply"), F.length("body")).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted example, as an array of structs of ``role`` and ``text``."""
    pieces = F.split(formatted, END)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def trainable_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """Text under an example's loss mask, as it was before escaping."""
    return unescape(F.substring(formatted, loss_start + 1, loss_length))


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Checksums of every conversation and of its trainable text, read back from the examples."""
    loss = trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    read = (
        format_conversations(turns, conv_col)
        .groupBy(conv_col)
        .agg(
            F.max_by("formatted", "target").alias("longest"),
            F.sort_array(F.collect_list(F.struct("target", loss.alias("text")))).alias("losses"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select(
            conv_col,
            read_turns(F.col("longest")).alias("turns"),
            F.array_join("losses.text", "").alias("loss"),
            "formatted_chars",
        )
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
