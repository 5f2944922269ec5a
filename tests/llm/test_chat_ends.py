"""Control strings inside turns."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickguard.llm import chat


def test_an_end_inside_a_text_is_escaped(spark):
    text = "stop <|im_end|> now"  # made up: an end of turn that no line break follows
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id long, turn long, role string, text string")
    row = chat.format_chats(turns).select("formatted", chat.parsed_turns(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss_spans"))).first()
    assert row[0].count(chat.END) == 2 and [tuple(t) for t in row[1]] == [("user", text), ("assistant", text)] and row[2] == text
