"""Conversations as training text, with a mask of what the model should learn to say.

Turns are sorted, neighbours with the same role share one block, and the blocks are
joined::

    <turn user>
    How do I sort a list?<next>
    In Python, please.</turn>
    <turn assistant>
    Call sorted().</turn>

Inside texts and roles ``&``, ``<`` and ``>`` are written as ``&amp;``, ``&lt;`` and
``&gt;``, so that no text can end a turn or start one, and every turn can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import let

OPEN, NEXT, CLOSE = "<turn ", "<next>\n", "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, *, learn: str = "assistant") -> DataFrame:
    """One training text per conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``loss``: the (start, length) in code points of each
    text said by the role ``learn``, as it stands in ``formatted``.  Turns are sorted by
    number, then role and text; rows that repeat are turns of their own.  NULL roles and
    texts count as empty, and rows without conv_id form one conversation.
    """
    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("turn"))
    sorted_turns = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turns: Column) -> Column:
        """Per turn what precedes its text, the text, and what follows."""
        def piece(turn: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(turns, i - 1)["role"] != turn["role"])
            closes = (i == F.size(turns) - 1) | (F.get(turns, i + 1)["role"] != turn["role"])
            return F.struct(
                F.when(opens, F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(">\n"))).otherwise("").alias("before"),
                escape(turn["text"]).alias("text"), F.when(closes, CLOSE).otherwise(NEXT).alias("after"),
                (turn["role"] == learn).alias("learn"))
        return F.transform(turns, piece)

    def loss(pieces: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"),
                         F.expr("CAST(array() AS array<struct<start: bigint, length: bigint>>)").alias("spans"))

        def add(so_far: Column, piece: Column) -> Column:
            begin = so_far["at"] + F.length(piece["before"])
            size = F.length(piece["text"]).cast("bigint")
            return F.struct((begin + size + F.length(piece["after"])).alias("at"), F.when(
                piece["learn"], F.array_append(so_far["spans"], F.struct(begin.alias("start"), size.alias("length"))))
                .otherwise(so_far["spans"]).alias("spans"))
        return F.aggregate(pieces, start, add, lambda end: end["spans"])

    built = sorted_turns.select("conv_id", let(let(F.col("turns"), pieces), lambda pieces: F.struct(
        F.array_join(F.transform(pieces, lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        loss(pieces).alias("loss"))).alias("built"))
    return built.select("conv_id", "built.formatted", "built.loss")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a formatted conversation."""
    blocks = F.split(formatted, CLOSE)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, ">\n", 1)
        role = unescape(F.substring(head, len(OPEN) + 1, 1 << 30))
        texts = F.split(F.substring(block, F.length(head) + 3, F.length(block)), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))
