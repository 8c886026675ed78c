"""Every conversation row becomes a turn of its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.llm import chat


def test_tied_repeated_and_null_turns_all_stay(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "hi"), (1, 0, "user", "hello"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "no"),
        (1, 1, "user", "why"), (1, 600, "user", "bye"), (1, 600, "user", "bye"), (1, None, "user", "b"), (1, None, "assistant", "a"),
        (None, 0, "user", None), (None, 0, "user", None),
    ]
    turns = chat.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    events = turns.withColumns({"seq": F.lit(0), "kind": F.lit("edit")})
    out = chat.format_conversations(events)
    read = out.select("conv_id", chat.formatted_text("pieces").alias("f"), chat.trained_text("pieces").alias("trained"))
    got = {r["conv_id"]: r for r in read.withColumn("turns", chat.read_turns("f")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [
        ("assistant", "a"), ("user", "b"), ("user", "hello"), ("user", "hi"), ("assistant", "no"), ("assistant", "yes"),
        ("user", "why"), ("user", "bye"), ("user", "bye"),
    ]
    assert got[1]["trained"] == "anoyes"
    assert [tuple(t) for t in got[None]["turns"]] == [("user", ""), ("user", "")]
