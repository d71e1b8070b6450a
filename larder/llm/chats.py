"""Chat formatting by prefix-target expansion, with DataFrame functions only.

A conversation becomes a row with its rendered turns.  ``examples`` makes one row of every
assistant turn: all turns before it are the context, and only the reply is trained on.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break.  Control strings inside a text get a backslash after their first character, and one more
if they have some already, so a text can neither open nor close a turn and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string, of this template or another common one.
_REST = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with its control strings made harmless; ``unescape`` reverses it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2$3")


def conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, rendered).

    Turns are in the order of ``turn_col``, nulls first, and turns with equal numbers in the order
    of role and text.  Null roles and texts are empty.  Repeated rows stay repeated turns, and
    rows with a null id form one conversation.  A conversation is held in one row, as its text is.
    """
    role = F.url_encode(F.coalesce(F.col(role_col), F.lit("")))
    rendered = F.concat(F.lit(START), role, F.lit("\n"), escape(F.coalesce(F.col(text_col), F.lit(""))), F.lit(END + "\n"))
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), rendered.alias("rendered"))
    return turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def formatted(turns: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(turns, lambda t: t["rendered"]), "")


def examples(chats: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, its ``position``, ``context`` and ``reply``.

    ``context`` ends with the opening of the assistant's turn, and ``reply`` with its end mark;
    only ``reply`` is to be trained on.  Conversations without an assistant turn have no example.
    A context is written out only if the column is used.
    """
    opening = F.lit(f"{START}assistant\n")
    turns = chats.select("conv_id", "turns", F.posexplode(F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("own"), t["rendered"].alias("rendered")))).alias("position", "turn")).where("turn.own")
    return turns.select(
        "conv_id", "position", F.concat(formatted(F.slice("turns", F.lit(1), F.col("position"))), opening).alias("context"),
        F.expr(f"substring(turn.rendered, {len(START) + len('assistant') + 2}, length(turn.rendered) - {len(START) + len('assistant') + 2})").alias("reply"))


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn, read back from the text of a conversation."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring(F.substring_index(p, "\n", 1), len(START) + 1, F.length(p))).alias("role"),
        unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text")))


def read_reply(reply: Column) -> Column:
    """The assistant's text, read back from the ``reply`` of an example."""
    return unescape(F.substring(reply, F.lit(1), F.length(reply) - len(END)))


def format_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples say when they are read back.

    The text of a conversation is the context and reply of its last example and the turns after it;
    ``turns_sha256`` covers role and text of every turn in it.  ``loss_chars`` and ``loss_sha256``
    cover the replies of all examples, in order.  A conversation without an assistant turn has no
    example, so its text is that of its turns, and its loss is empty.
    """
    chats = conversations(turns)
    found = examples(chats).groupBy("conv_id").agg(
        F.max_by(F.struct("position", F.concat("context", "reply", F.lit("\n")).alias("text")), "position").alias("last"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", read_reply(F.col("reply")).alias("text")))),
                                 lambda r: r["text"]), "").alias("loss")).withColumnRenamed("conv_id", "_conv")
    rest = formatted(F.slice("turns", F.coalesce(F.col("last.position") + 2, F.lit(1)), F.greatest(F.size("turns"), F.lit(1))))
    text, loss = F.concat(F.coalesce("last.text", F.lit("")), rest), F.coalesce("loss", F.lit(""))
    said = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select("conv_id", text.alias("text"), loss.alias("loss"))
            .select("conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
