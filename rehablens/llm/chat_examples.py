"""Training examples from conversations: one for every reply of the assistant.

Each reply becomes an example of its own.  All turns before it are its context,
and only the reply is trainable.  Turns after the last reply, or those of a
conversation without one, come as a last example in which nothing is trainable,
so no turn is lost.  A turn is written as ``### role: text</turn>`` and a line
feed.  The strings that mark turns are escaped inside texts and roles, so every
conversation can be read back from its examples.

An example holds its whole context, so a conversation has to fit in a row; its
turns are gathered once and its examples made row by row.  Turns are ordered by
``turn``, nulls first, then by role and text; repeated rows are turns of their
own.  Null roles and texts count as empty.  A turn without a conversation id is a
conversation by itself.  Other columns are ignored.  An empty table gives an
empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
#: What is escaped, and by what.  The backslash comes first: no later escape contains another one.
ESCAPES = {"\\": "\\b", "</turn>": "\\e", "###": "\\h", ":": "\\c"}


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def escaped(text: Column, in_role: bool = False) -> Column:
    """The text without any string that marks turns; a colon ends a role, so it is escaped there."""
    return _replaced(text, [(k, v) for k, v in ESCAPES.items() if in_role or k != ":"])


def unescaped(text: Column) -> Column:
    """The text as it was before ``escaped``."""
    return _replaced(text, [(v, k) for k, v in reversed(ESCAPES.items())])


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per example, from columns conv_id, turn, role and text.

    ``example`` counts a conversation's ``n_examples`` examples from 0.  ``text`` is the
    context and the reply; its characters from ``loss_start`` up to ``loss_end`` are trainable.
    ``loose`` tells turns without a conversation id apart and is null for all others.
    """
    rows = turns.select(
        "conv_id", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("loose"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    held = rows.groupBy("conv_id", "loose").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(START), escaped(t["role"], in_role=True), F.lit(AFTER_ROLE), escaped(t["text"]), F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (
        F.element_at("turns", k)["role"] == TRAINED_ROLE) | (k == F.size("turns")))
    held = held.select("conv_id", "loose", "turns", written.alias("written"), ends.alias("ends"))
    each = held.select("conv_id", "loose", "turns", "written", F.size("ends").alias("n_examples"), F.posexplode("ends").alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    trainable = F.when(last["role"] == TRAINED_ROLE, F.char_length(escaped(last["text"]))).otherwise(0)
    each = each.select("conv_id", "loose", "example", "n_examples", trainable.alias("trainable"),
                       F.array_join(F.slice("written", F.lit(1), F.col("end")), "").alias("text"))
    loss_end = F.char_length("text") - len(END)
    return each.select("conv_id", "loose", "example", "n_examples", "text",
                       (loss_end - F.col("trainable")).alias("loss_start"), loss_end.alias("loss_end"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """The conversations behind ``reply_examples``, one row each.

    ``turns`` holds role and text of every turn, ``trained`` the trainable texts in order,
    and ``formatted_chars`` counts the characters of all examples.
    """
    def read(written: Column) -> Column:
        role_end = F.instr(written, AFTER_ROLE)
        return F.struct(unescaped(F.substr(written, F.lit(len(START) + 1), role_end - len(START) - 1)).alias("role"),
                        unescaped(F.substr(written, role_end + len(AFTER_ROLE))).alias("text"))

    # The last example holds all turns; after the last of them nothing follows.
    pieces = F.split("text", END)
    turns = F.when(F.col("example") == F.col("n_examples") - 1, F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read))
    trained = F.when(F.col("loss_end") > F.col("loss_start"), unescaped(
        F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))))
    parts = examples.select("conv_id", "loose", turns.alias("turns"), F.struct("example", trained.alias("text")).alias("trained"),
                            F.char_length("text").cast("long").alias("n"))
    whole = parts.groupBy("conv_id", "loose").agg(
        F.first("turns", ignorenulls=True).alias("turns"), F.sort_array(F.collect_list("trained")).alias("trained"),
        F.sum("n").alias("formatted_chars"))
    return whole.select("conv_id", "turns", F.filter("trained.text", lambda t: t.isNotNull()).alias("trained"), "formatted_chars")
