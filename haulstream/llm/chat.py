"""Chats as training text: marked turns, a loss mask, and a way back to the turns, all in Spark expressions.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``; neighbouring turns of one
role share these marks, with ``<|im_sep|>`` between their texts. Within roles and texts ``<|`` gets a backslash
in its middle, so no text can pass for a mark, and reading takes the backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|br|>"
PIECES = "array<struct<text: string, loss: boolean>>"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: one more backslash wherever only backslashes, or nothing, part ``<`` from ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(rows: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id and pieces.

    The training text is all pieces one after the other (``formatted_text``). ``loss`` marks the pieces to learn
    from: the texts of ``learned`` roles, without any marks. Turns go by ``turn``, null first, then by role and
    text, so repeated rows stay and equal tables give equal results. Null roles and texts are empty, a null
    conv_id is a conversation of its own, other columns are ignored, and no rows give no rows. A conversation
    is one row of the result, so all of it must fit into one; that is the only limit to the length of texts.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.select("conv_id", turn.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    turns = F.col("turns")
    begins = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda k: (k == 0) | (turns[k]["role"] != turns[k - 1]["role"]))
    chats = chats.select("conv_id", "turns", begins.alias("begins"))
    begins = F.col("begins")

    def plain(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def block(begin: Column, number: Column) -> Column:
        """All neighbouring turns of one role, between one pair of marks."""
        upto = F.coalesce(F.get(begins, number + 1), F.size(turns))
        role = turns[begin]["role"]
        texts = F.transform(F.slice(turns, begin + 1, upto - begin), lambda row, k: F.array(
            plain(F.when(k == 0, F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))).otherwise(NEXT)),
            F.struct(escaped(row["text"]).alias("text"), role.isin(*learned).alias("loss"))))
        return F.concat(F.flatten(texts), F.array(plain(F.lit(END))))

    return chats.select("conv_id", F.flatten(F.transform(begins, block)).cast(PIECES).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(pieces["text"], "")


def learned_text(pieces: Column) -> Column:
    """What the loss mask covers, as it stood in the conversation."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["loss"]), lambda piece: unescaped(piece["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a training text was made from, in order."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|im_sep\|>")
        role = unescaped(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(text, r"<\|im_end\|>\n"), lambda block: block != ""), turns))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows`` and read each conversation back: its turns, what is learned from it, and its length."""
    chats = format_chats(rows).select("conv_id", formatted_text(F.col("pieces")).alias("text"), learned_text(F.col("pieces")).alias("loss"))
    read = chats.select("conv_id", "text", "loss", read_turns(F.col("text")).alias("turns"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
