"""Conversations as training text: one string of marked turns, with a loss mask.

The turns of a conversation are collected, sorted and merged where neighbours
have the same role.  Each merged turn is written as::

    <|im_start|>ROLE
    TEXT<|im_part|>TEXT<|im_end|>

where ``<|im_part|>`` stands between texts that were turns of their own.  Texts
and roles cannot forge these marks: ``<|`` inside them becomes ``<\\|``, ``<\\|``
becomes ``<\\\\|`` and so on, and reading takes one backslash away again.

The result is a list of segments.  Joined, they are the formatted string; a
segment is under the loss mask when ``loss`` is true, which holds for exactly the
texts of the learned role.  Segments can be tokenised one by one, so no token
straddles the edge of the mask.

Everything is built from column expressions.  A conversation becomes one row, so
its text has to fit into one value (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.text import let

START, PART, END, BREAK = "<|im_start|>", "<|im_part|>", "<|im_end|>", "<|im_break|>"


def escape_marks(text: Column) -> Column:
    """Text that holds no ``<|``; ``unescape_marks`` gives the original back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def merge_turns(turns: Column) -> Column:
    """Runs of turns with one role as (role, texts), from an ordered array with ``role`` and ``text``."""
    def runs(rows: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(rows)), lambda i: (i == 1) | (
            F.element_at(rows, i)["role"] != F.element_at(rows, F.greatest(i - 1, F.lit(1)))["role"]))
        return let(starts, lambda first: F.transform(first, lambda start, k: F.struct(
            F.element_at(rows, start)["role"].alias("role"),
            F.slice(rows, start, F.coalesce(F.get(first, k + 1), F.size(rows) + 1) - start)["text"].alias("texts"))))
    return F.when(F.size(turns) > 0, let(turns, runs)).otherwise(F.array())


def turn_segments(merged: Column, learned_role: str) -> Column:
    """The marked text of merged turns as an array of (text, loss)."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(turn: Column) -> Column:
        role = F.replace(escape_marks(turn["role"]), F.lit("\n"), F.lit(BREAK))
        return F.concat(
            F.array(segment(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False))),
            F.flatten(F.transform(turn["texts"], lambda text, k: F.array(
                segment(F.when(k > 0, F.lit(PART)).otherwise(F.lit("")), F.lit(False)),
                segment(escape_marks(text), turn["role"] == learned_role)))),
            F.array(segment(F.lit(f"{END}\n"), F.lit(False))))

    return F.filter(F.flatten(F.transform(merged, of_turn)), lambda s: s["text"] != "")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id`` and ``segments`` (text, loss) of every conversation in ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are ordered by ``turn`` (NULL first), then by role and text, so the
    result does not depend on row order when a number repeats.  Repeated rows
    stay, each as a turn.  A NULL role or text counts as empty.  Rows with a NULL
    ``conv_id`` form one conversation.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    def known(name: str) -> Column:
        return F.coalesce(name, F.lit("")).alias(name)

    turns = F.array_sort(F.collect_list(F.struct("turn", known("role"), known("text"))))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", turn_segments(merge_turns(F.col("turns")), learned_role).alias("segments")))


def formatted_text(segments: Column) -> Column:
    """The whole training string."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_marks(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as an array of (role, text), each row of the conversation on its own."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape_marks(F.replace(F.substring(head, len(START) + 1, F.length(head)), F.lit(BREAK), F.lit("\n")))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        return F.transform(F.split(body, r"<\|im_part\|>"), lambda text: F.struct(
            role.alias("role"), unescape_marks(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from the training strings, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` the text that a model is trained to write.
    """
    formatted = format_conversations(conversations).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("loss"))
    read = formatted.select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
