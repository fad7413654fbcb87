"""Fingerprints of texts from closed syncmers.

A substring of ``LENGTH`` characters is a closed syncmer if its smallest inner
substring (by hash) stands at one of its two ends.  Whether it is one depends on
nothing around it, so equal passages give equal anchors wherever they stand.  A
fingerprint keeps every anchor whose hash is below a fixed bound, and at least some of
the smallest, in text order: it grows with the text, so long texts that share a passage
share anchors.  Two texts are alike as far as they share anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshelf.llm.words import chunks, mix

#: Characters of an anchor and of its inner substrings, and least anchors in a fingerprint of a text that has as many.
LENGTH, INNER, ANCHORS = 10, 4, 64
#: All anchors with a smaller hash are kept: an eighth of them.
BOUND = 1 << 29
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    total = codes[:len(codes) - size + 1].copy()
    for i in range(1, size):
        total = total * _BASE + codes[i:len(codes) - size + 1 + i]
    return mix(total)


def fingerprint_text(texts: list[str]) -> list[str]:
    """Fingerprint of each text: eight hexadecimal digits per anchor.

    A text too short for a syncmer has one anchor, its own hash; an empty one has none.
    """
    raw = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    codes = np.concatenate([*raw, np.zeros(LENGTH, np.uint32)]).astype(np.uint64) + np.uint64(1)
    inner = _rolling(codes, INNER)
    width = LENGTH - INNER
    low = inner[:len(inner) - width].copy()
    for i in range(1, width + 1):
        np.minimum(low, inner[i:len(inner) - width + i], out=low)
    at = np.flatnonzero((inner[:len(low)] == low) | (inner[width:] == low))
    hashes = (_rolling(codes, LENGTH)[at] >> np.uint64(32)).astype(np.uint32)
    edges = np.searchsorted(at, np.concatenate(([0], ends)))
    lasts = np.searchsorted(at, np.maximum(ends - LENGTH + 1, 0))
    out = []
    for text, own, a, b in zip(texts, raw, edges[:-1], lasts, strict=True):
        if b > a:
            values, first = np.unique(hashes[a:b], return_index=True)
            size = max(ANCHORS, int(np.searchsorted(values, BOUND)))
            values, first = values[:size], first[:size]
            out.append(values[np.argsort(first)].astype(">u4").tobytes().hex())
        else:
            out.append(f"{int(_whole(own)):08x}" if text else "")
    return out


def _whole(codes: np.ndarray) -> int:
    value = np.uint64(len(codes))
    with np.errstate(over="ignore"):
        for c in codes:
            value = value * _BASE + np.uint64(c)
        return int(mix(np.array([value]))[0] >> np.uint64(32))


def likeness_of(a: str, b: str) -> float:
    """Share of the anchors, up to the greatest hash that both fingerprints cover, that both have in the same order; 1 for two empty ones."""
    if a == b:
        return 1.0
    x, y = ({f[i:i + 8]: i for i in range(0, len(f), 8)} for f in (a, b))
    most = min(max(*f, f"{BOUND - 1:08x}") if len(f) >= ANCHORS else "g" for f in (x, y))       # "g" is above all digits
    joint = [h for h in x.keys() | y.keys() if h <= most]
    ends: list[int] = []                                 # ends of the longest common order
    for place in (y[h] for h in sorted((h for h in joint if h in x and h in y), key=x.__getitem__)):
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) / len(joint)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""
    def make(texts: pd.Series) -> pd.Series:
        values = texts.fillna("")
        return pd.Series([f for part in chunks(values, 1 << 20) for f in fingerprint_text(values[part].tolist())], dtype=object)
    return F.pandas_udf(make, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)
    return F.pandas_udf(compare, "double")(a, b)
