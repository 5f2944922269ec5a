"""Chat formatting that can be read back exactly.

A conversation is written as one text in which control strings mark each turn.
A turn is written as it is if it contains no control string and the same grammar
reads it back unchanged.  In all others every ``<|`` is escaped, so that control
strings stand only between turns, and the turn then comes back identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Put one more backslash inside every ``<|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Take one backslash out of every escaped ``<|``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(role: Column, encode: bool) -> Column:
    """A role keeps to one line: line breaks and backslashes are written as two characters."""
    if encode:
        return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    parts = F.split(role, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def turn_text(role: Column, text: Column) -> Column:
    """One turn between its control strings."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END), F.lit("\n"))


def parsed_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation contains."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def read(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        role = _role(unescaped(F.substr(header, F.lit(len(START) + 1))), encode=False)
        return F.struct(role.alias("role"), unescaped(F.substr(piece, F.length(header) + 2)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn: str = "assistant"
) -> DataFrame:
    """(id, formatted, loss_spans): every conversation as one text.

    ``loss_spans`` lists the texts of the ``learn`` role as start and length in
    characters of ``formatted``.  Turns follow the turn number, then role and
    text; repeated rows are repeated turns.  A null role or text counts as empty,
    and rows without an id form one conversation.  Further columns are left out.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    as_is = turn_text(_role(F.col("role"), encode=True), F.col("text"))
    same = (parsed_turns(as_is) == source) & ~F.concat("role", "text").rlike(r"<\|im_(start|end)\|>")
    rows = rows.withColumn("safe", same).select(
        "id",
        "turn",
        "role",
        "text",
        F.when(F.col("safe"), _role(F.col("role"), encode=True)).otherwise(escaped(_role(F.col("role"), encode=True))).alias("_role"),
        F.when(F.col("safe"), F.col("text")).otherwise(escaped("text")).alias("_text"),
    )
    rows = rows.withColumn("part", turn_text(F.col("_role"), F.col("_text")))
    order = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum(F.length("part")).over(order)
    length = F.length("_text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("start", after - length - len(END) - 1)
    span = F.when(F.col("role") == learn, F.struct(F.col("start"), length.cast("bigint").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("place", "part", span.alias("span"))))
    return rows.groupBy("id").agg(parts.alias("parts")).select(
        "id",
        F.array_join(F.col("parts.part"), "").alias("formatted"),
        F.filter(F.col("parts.span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model learns from, read back through the spans and unescaped."""
    pieces = F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(pieces, "")
