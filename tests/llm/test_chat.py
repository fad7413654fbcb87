"""Folding of chat events and exact round trips of rendered chats.  All chat texts are made up for the test."""

import random

from pyspark.sql import functions as F

from snapshelf.llm.chat import fold_events, learned, read_back, render

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string"


def test_fold(spark):
    rows = [(1, 1, 2, "delta", None, "lo"), (1, 1, 1, "delta", "user", "hel"), (1, 1, 1, "delta", "user", "hel"),
            (1, 2, 1, "delta", "assistant", "no"), (1, 2, 2, "regenerate", None, None), (1, 2, 3, "delta", None, "yes"), (1, 2, 4, "delta", None, "!"),
            (1, 3, 1, "delta", "user", "typo"), (1, 3, 2, "edit", "user", "fixed"), (2, 1, 1, "edit", None, None), (None, 1, 1, "delta", "user", "x")]
    got = fold_events(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1, "user", "hello"), (1, 2, "assistant", "yes!"), (1, 3, "user", "fixed"),
                                                       (2, 1, "", ""), (None, 1, "user", "x")], key=str)
    assert fold_events(spark.createDataFrame([], EVENTS)).count() == 0


def test_round_trip(spark):
    rng = random.Random(2)
    pieces = ["<turn>", "</turn>", "\\", "\n", "<turn", "</turn>\n", "user", "é😀", "$1", "\\\\", "", " ", "n"]
    made = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(9)))
    chats = {c: [(rng.choice(["user", "assistant", "a\nb", "c\\n", "\\\\\n"]), made()) for _ in range(rng.randrange(1, 9))] for c in range(300)}
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    frame = render(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))
    for r in frame.select("conv_id", read_back(F.col("formatted")).alias("turns"), learned(F.col("formatted"), F.col("loss")).alias("learned")).collect():
        assert [tuple(t) for t in r.turns] == chats[r.conv_id]
        assert r.learned == "".join(t for role, t in chats[r.conv_id] if role == "assistant")


def test_a_million_backslashes(spark):
    text = "\\" * 1_000_000 + "</turn> <turn"
    out = render(spark.createDataFrame([(1, 1, "assistant", text)], "conv_id long, message int, role string, text string"))
    assert out.select(learned("formatted", "loss")).first()[0] == text
