"""Chat transcripts as single training strings, built from Spark expressions only.

A conversation becomes ``<|role|>text`` for each turn. A turn by the same role as
the one before joins its block as ``<|+|>text``. Control strings inside texts are
escaped, so that a text can neither end its turn nor forge another; reading a
string back yields the original turns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# "~0" stands for the escape sign itself, "~1" and on for these strings.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "|>", "+|")
TEXT_CONTROL = 5  # the last two matter in role names only


def escape(text: Column, control: tuple[str, ...] = CONTROL[:TEXT_CONTROL]) -> Column:
    """Replace control strings by codes."""
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(f"~{c[0]}")), enumerate(control, 1), text)


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    text = reduce(lambda t, c: F.replace(t, F.lit(f"~{c[0]}"), F.lit(c[1])), enumerate(CONTROL, 1), text)
    return F.replace(text, F.lit("~0"), F.lit("~"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, mask``: one string per conversation and what to train on.

    ``mask`` has an entry for each turn: the code points of its mark, those of its
    text, and whether the text counts for the loss (assistant turns). Null texts
    and roles are empty. Turns with equal numbers are ordered by role and text,
    repeated rows are kept, and a null ``conv_id`` is one conversation. Other
    columns are ignored.
    """
    role = escape(F.coalesce("role", F.lit("")), CONTROL)
    role = F.when(role == "+", "~7").otherwise(role)
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def marked(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        mark = F.concat(F.lit("<|"), F.when(same, "+").otherwise(t["role"]), F.lit("|>"))
        return F.struct(mark.alias("mark"), t["text"].alias("text"), (t["role"] == "assistant").alias("loss"))

    parts = turns.select("conv_id", F.transform("turns", marked).alias("parts"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["mark"]).alias("mark"), F.length(p["text"]).alias("text"), p["loss"].alias("loss"))).alias("mask"),
    )


def _after_first(parts: Column) -> Column:
    return F.slice(parts, 2, F.size(parts))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as an array of ``role, text``."""
    blocks = _after_first(F.split(formatted, r"<\|(?!\+\|>)"))

    def turns(block: Column) -> Column:
        name = F.substring_index(block, "|>", 1)
        role = F.when(name == "~7", "+").otherwise(unescape(name))
        texts = F.split(F.substr(block, F.length(name) + 3), r"<\|\+\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    marked = _after_first(F.split(formatted, r"<\|"))
    under = F.zip_with(marked, mask, lambda t, m: F.when(m["loss"], unescape(F.substr(t, m["mark"] - 1, m["text"]))).otherwise(""))
    return F.array_join(under, "")


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and sum up turns and loss text by hashes."""
    read = format_conversations(conversations).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("mask")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
