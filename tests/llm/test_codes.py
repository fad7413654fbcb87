"""Nearest codes against a comparison with all codes."""

import random

import pytest

from snapshelf.llm.codes import nearest_codes, sign_codes


@pytest.mark.parametrize("blocks", [(1 << 15, 1 << 12), (70, 9)])
def test_nearest(spark, monkeypatch, blocks):
    monkeypatch.setattr("snapshelf.llm.codes.BLOCK", blocks[0])
    monkeypatch.setattr("snapshelf.llm.codes.QUERIES", blocks[1])
    rng = random.Random(1)
    codes = [(i, rng.randbytes(6)) for i in range(300)] + [(i, b"\0\1" * 3) for i in range(300, 330)]      # equal codes
    rows = [*codes, codes[5], (900, None), (None, b"\0" * 6), (901, b"\0\0")]
    frame = spark.createDataFrame(rows, "id long, code binary")
    got = {r.id: r for r in nearest_codes(frame, frame.filter("id % 10 = 0"), 7).collect()}
    near = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    for i, code in codes:
        if i % 10 == 0:
            want = sorted((near(code, c), j) for j, c in codes)[:7]
            assert list(zip(got[i].distances, got[i].neighbours, strict=True)) == want
    assert got[900].neighbours == [] and len(got) == 34


def test_signs(spark):
    rows = [(1, [1.0, -1.0, None, float("nan"), 0.5]), (2, None), (3, [])]
    got = {r.id: r.code for r in sign_codes(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v").collect()}
    assert got == {1: bytearray([17, 0]), 2: None, 3: bytearray()}
