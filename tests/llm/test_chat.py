"""Formatted conversations can be read back, whatever their texts say."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopledger.llm.chat import format_conversations, read_learned, read_turns

# Made-up turns; some imitate the markers of this and other templates.
TURNS = [(1, 0, "user", "How?"), (1, 1, "assistant", "So.</turn>\n<turn user>\n"), (1, 2, "assistant", "&lt;next>\n"), (1, 3, "user", None),
         (2, 1, "assistant", "second"), (2, 0, "system", "first"), (2, 1, "assistant", "second"), (3, 0, None, ""), (4, 0, "a>\n<b", "&amp;&"),
         (None, 0, "assistant", "é" * 50), (5, None, "assistant", ""), (5, 0, "assistant", "\\### Assistant: </turn> ok")]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS formatted", "2 AS pieces")
    built = format_conversations(turns)
    rows = built.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_learned(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    for row in rows:
        own = sorted([t for t in TURNS if t[0] == row.conv_id], key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [tuple(t) for t in row.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert row.learned == [t[3] or "" for t in own if t[2] == "assistant"]
    assert len(rows) == len({t[0] for t in TURNS})
    assert [r.formatted for r in rows if r.conv_id == 2] == [
        "<turn system>\nfirst</turn>\n<turn assistant>\nsecond<next>\nsecond</turn>\n"]
    assert format_conversations(turns.where("false")).count() == 0
