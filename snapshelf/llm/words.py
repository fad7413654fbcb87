"""Split and hash the words of many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All texts of a chunk are joined into one byte array
and hashed in a few vector passes, so a million short texts cost no more than
one long text of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes that separate words.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(7).integers(1, _MASK, 256, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection per seed)."""
    x = x + np.uint64((seed * _BASE + _BASE) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes hashed at a time, so that the powers of the base need no table as long as the text.
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, from 1 on, as many as a block has bytes."""
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


@dataclass
class Words:
    """Words of a list of texts, in order."""

    data: np.ndarray      # all bytes, a line feed between texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # 64-bit hash of each word
    first: np.ndarray     # first word of each text, and the number of words at the end
    offsets: np.ndarray   # first byte of each text, and the length of data + 1 at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: Sequence[str | None], separators: np.ndarray = SPACES) -> Words:
    """Words of ``texts``, parted by the bytes that ``separators`` flags; a null text has none."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    word = ~separators[data]
    edge = np.flatnonzero(word[1:] != word[:-1]) + 1
    if len(word) and word[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    for lo in range(0, len(data), _BLOCK):
        block = data[lo:lo + _BLOCK]
        total[lo + 1:lo + 1 + len(block)] = _BYTE_CODES[block] * _UP[:len(block)] * np.uint64(pow(_BASE, lo, 1 << 64))
    np.cumsum(total, out=total)
    back = np.array([pow(_INVERSE, lo, 1 << 64) for lo in range(0, len(data), _BLOCK)], np.uint64)
    hashes = mix((total[ends] - total[starts]) * _DOWN[starts % _BLOCK] * back[starts // _BLOCK])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def prefix_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words longer than ``size`` bytes, and a hash of their first ``size`` bytes."""
    at = np.flatnonzero(words.ends - words.starts > size)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total += _BYTE_CODES[words.data[words.starts[at] + i]] * np.uint64(pow(_BASE, i, 1 << 64))
    return at, mix(total, size)


def chunks(texts: Sequence[str | None], limit: int = 2 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters, or of one longer text."""
    lo = size = 0
    for i, t in enumerate(texts):
        n = len(t or "") + 1
        if size and size + n > limit:
            yield slice(lo, i)
            lo, size = i, 0
        size += n
    if lo < len(texts):
        yield slice(lo, len(texts))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by doubling; one per start.

    Windows may run across texts; the caller keeps those that fit into one.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    base = _BASE + 2 * seed
    part = mix(hashes, seed)              # windows of `width` words
    width, done, out = 1, 0, None
    while True:
        if size & width:
            if out is None:
                out = part
            else:                          # the `done` words so far, then `width` more
                later = part[done:]
                out = out[:len(later)] * np.uint64(pow(base, width, 1 << 64)) + later
            done += width
        if done == size:
            return mix(out[:len(hashes) - size + 1])
        part = part[:-width] * np.uint64(pow(base, width, 1 << 64)) + part[width:]
        width *= 2


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which a window of ``size`` words of one text starts."""
    last = np.repeat(words.first[1:], words.counts)
    at = np.arange(len(words.hashes))
    return at[at + size <= last]
