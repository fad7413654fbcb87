"""Syncmer fingerprints: context-free anchors, equality and likeness."""

import random

from pyspark.sql import functions as F

from snapshelf.llm.fingerprints import fingerprint, fingerprint_text, likeness, likeness_of

RNG = random.Random(5)


def prose(n):
    return " ".join("".join(RNG.choice("aeioubcdlmnst") for _ in range(RNG.randrange(2, 9))) for _ in range(n))


def test_anchors_depend_on_their_text_only():
    one, two = prose(9), prose(9)
    alone, inside = fingerprint_text([one])[0], fingerprint_text([two + one])[0]
    cut = lambda f: {f[i:i + 8] for i in range(0, len(f), 8)}
    assert cut(alone) <= cut(inside)
    texts = [prose(RNG.randrange(40)) for _ in range(50)] + ["é" * 30, "", "ab"]
    assert fingerprint_text(texts) == [fingerprint_text([t])[0] for t in texts]


def test_likeness_follows_shared_text():
    for _ in range(40):
        text, other = prose(300), prose(300)
        a, b, c = fingerprint_text([text, text[:len(text) * 3 // 4] + other[:len(text) // 4], other])
        assert likeness_of(a, a) == 1 and likeness_of(a, b) == likeness_of(b, a)
        assert likeness_of(a, b) > 0.35 and likeness_of(a, c) < 0.1


def test_columns(spark):
    rows = spark.createDataFrame([("some longer text here", "x"), (None, ""), ("ab", "ab"), ("ab", "ba")], "a string, b string")
    got = rows.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).select(likeness(F.col("a"), F.col("b")).alias("x"), "a").collect()
    assert [r.x for r in got] == [0, 1, 1, 0] and got[1].a == ""


def test_long_texts_share_the_anchors_of_a_passage():
    cut = lambda f: {f[i:i + 8] for i in range(0, len(f), 8)}
    for _ in range(5):
        passage = prose(50)
        a, b = fingerprint_text([prose(9000) + passage + prose(9000), prose(7000) + passage + prose(11000)])
        assert len(cut(a) & cut(b) & cut(fingerprint_text([passage])[0])) > 1


def test_likeness_of_texts_of_unequal_length():
    text = prose(4000)
    whole, half, start = fingerprint_text([text, text[:len(text) // 2], text[:300]])
    assert 0.4 < likeness_of(whole, half) < 0.6 and likeness_of(whole, start) < 0.1
