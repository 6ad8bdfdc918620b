r"""Training examples from conversations: each assistant reply with everything said before it.

Every assistant turn becomes an example of its own: ``context`` renders all turns before it, and
``target`` is the reply with its closing mark, the only part that is trained on. Turns after the
last reply form a closing example with an empty target, so that no turn is lost.

A turn is rendered as ``<role>text</turn>``. Inside texts and roles a backslash becomes ``\b``,
``<`` becomes ``\l`` and ``>`` becomes ``\g``, so a text can't forge a mark and is read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
CODES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, code in CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, example (from 0), context and target.

    ``turns`` has conv_id, turn, role and text. A null role or text counts as empty; turns of equal
    number (repeated rows too) all stay, ordered by role and text, null numbers first. A null conv_id
    is a conversation like any other. An empty table gives no example.
    """
    clean = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(clean)).alias("turns"))
    opened = lambda t: F.concat(F.lit("<"), escape(t.role), F.lit(">"))
    rendered = grouped.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t.role == "assistant").alias("reply"), opened(t).alias("open"),
            F.concat(escape(t.text), F.lit(END)).alias("rest"))).alias("turns"),
    )
    n = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), n), lambda k: F.element_at("turns", k).reply)
    # The place after the last turn stands for the closing example.
    ends = F.when(F.element_at("turns", -1).reply, replies).otherwise(F.concat(replies, F.array(n + 1)))
    placed = rendered.select("conv_id", "turns", F.posexplode(ends).alias("example", "place"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("place") - 1), lambda t: F.concat(t.open, t.rest)), "")
    own = F.get("turns", F.col("place") - 1)
    return placed.select(
        "conv_id", F.col("example").cast("long"),
        F.concat(before, F.coalesce(own.open, F.lit(""))).alias("context"),
        F.coalesce(own.rest, F.lit("")).alias("target"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, 2, 2**31 - 1), ">", 1)).alias("role"),
        unescape(F.substring_index(p, ">", -1)).alias("text")))


def read_target(target: Column) -> Column:
    """The trained text of an example, unescaped and without its closing mark."""
    return unescape(F.replace(target, F.lit(END), F.lit("")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them.

    n_turns and turns_sha256 come from the last example, which renders the whole conversation;
    loss_chars and loss_sha256 from the targets of all examples in order; formatted_chars is the
    length of all examples.
    """
    last = F.max_by(F.concat("context", "target"), "example")
    grouped = examples.groupBy("conv_id").agg(
        read_turns(last).alias("turns"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("example", read_target(F.col("target")).alias("text")))),
            lambda x: x.text), "").alias("loss"),
        F.sum(F.length("context") + F.length("target")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"), "n_examples",
    )
