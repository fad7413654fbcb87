"""Find documents that share most of their word n-grams.

Two texts are linked if the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The join runs on distinct texts:

1. Banded MinHash keys bring similar texts together.  With the default bands a
   pair at the threshold is missed with a probability near 1e-10.
2. Texts that keys connect, directly or through others, form groups, which are
   compared in blocks of bounded size.
3. Within a block, MinHash values are compared a few at a time.  A pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance; the n-grams of the rest are compared exactly.

Blocks return the number of links of each text and a tree over linked texts,
never the pairs, so a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.components import components
from snapshelf.llm.words import chunks, mix, split_words, window_hashes
from snapshelf.sources.tables import read_table

#: Words in an n-gram, and the least similarity of a link.
NGRAM, THRESHOLD = 5, 0.8
#: MinHash values in a band, and bands: (1 - 0.8**6)**75 is about 1e-10.
ROWS, BANDS = 6, 75
#: MinHash values of the comparison, how many are looked at in a step, and the posterior that drops a pair.
VALUES, STEP, TOLERANCE = 128, 8, 1e-9
#: About so many texts and characters are compared in one block.
BLOCK_TEXTS, BLOCK_CHARS = 1024, 8 << 20

_RANDOM = np.random.default_rng(11).integers(1, 1 << 32, (2, ROWS * BANDS + VALUES), np.uint32)


def ngram_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, and where each text's start.

    A text of fewer words has one n-gram of all its words; one without words has none.
    """
    w = split_words(texts)
    counts = np.where(w.counts >= size, w.counts - size + 1, (w.counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.empty(first[-1], np.uint64)
    full = w.counts >= size
    at = np.repeat(w.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    every = window_hashes(w.hashes, size)
    long = np.repeat(full, counts)
    out[long] = every[at[long]]
    for i in np.flatnonzero(~full & (w.counts > 0)):
        words = w.hashes[w.first[i]:w.first[i + 1]]
        out[first[i]] = window_hashes(words, len(words), 3)[0]
    return out, first


def min_hashes(grams: np.ndarray, first: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """MinHash values ``lo`` to ``hi`` of non-empty sets, one row per value."""
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((hi - lo, len(first) - 1), np.uint32)
    for k in range(lo, hi):
        out[k - lo] = np.minimum.reduceat(folded * (_RANDOM[0, k] | np.uint32(1)) + _RANDOM[1, k], first[:-1])
    return out


def least_matches(threshold: float, steps: range, tolerance: float) -> dict[int, int]:
    """Fewest equal values, of the first n, at which a pair stays in the comparison.

    With a uniform prior, the posterior probability of a similarity of at least
    ``threshold`` after m of n values match is P(Binomial(n + 1, threshold) <= m).
    """
    need = {}
    for n in steps:
        below = m = 0
        while True:
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                break
            m += 1
        need[n] = m
    return need


def _bands(size: int):
    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"], 1 << 20):
                frame = batch[part]
                grams, first = ngram_sets(frame["text"].tolist(), size)
                has = np.flatnonzero(np.diff(first))
                if len(has):
                    values = min_hashes(grams, np.append(first[has], first[-1]), 0, ROWS * BANDS).astype(np.uint64)
                    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(has), 1)
                    for r in range(ROWS):
                        keys = mix(keys ^ values[r::ROWS])
                    yield pd.DataFrame({"node": frame["node"].to_numpy()[has], "keys": list(keys.T.view(np.int64))})
    return bands


def _sets(size: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                frame = batch[part]
                grams, first = ngram_sets(frame.pop("text").tolist(), size)
                yield frame.assign(grams=[np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)])
    return sets


def _compare(threshold: float):
    need = least_matches(threshold, range(STEP, VALUES + 1, STEP), TOLERANCE)
    ratio = Fraction(str(threshold))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("digest").sort_values(["root", "digest"], ignore_index=True)
        sets = [np.frombuffer(g, np.uint64) for g in frame["grams"]]
        sizes = np.array([len(s) for s in sets])
        first = np.concatenate(([0], np.cumsum(sizes)))
        grams = np.concatenate(sets)
        values = min_hashes(grams, first, ROWS * BANDS, ROWS * BANDS + VALUES).T.copy()
        grams = np.unique(grams, return_inverse=True)[1]
        root = frame["root"].to_numpy()
        ends = np.searchsorted(root, root, "right")      # a text's partners follow it in its group
        side, i, j = (frame[c].to_numpy() for c in ("side", "i", "j"))
        links, tree, weight = np.zeros(len(frame), np.int64), np.arange(len(frame)), frame["copies"].to_numpy()
        marked = np.zeros(grams.max(initial=0) + 1, np.int64)
        at, found = 0, []
        while at < len(frame):                           # rows with about a million partners at a time
            rows = np.arange(at, max(at + 1, at + np.searchsorted(np.cumsum((ends - np.arange(len(frame)))[at:]), 1 << 20)))
            at = rows[-1] + 1
            n = ends[rows] - rows - 1
            a = np.repeat(rows, n)
            b = a + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ok = (i[a] == j[a]) | (side[a] != side[b])   # a block of two sides leaves each side to its own block
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            ok &= small * ratio.denominator >= large * ratio.numerator
            a, b = a[ok], b[ok]
            same = np.zeros(len(a), np.int64)
            for n in need:
                same += (values[a, n - STEP:n] == values[b, n - STEP:n]).sum(1)
                ok = same >= need[n]
                a, b, same = a[ok], b[ok], same[ok]
            each, starts = np.unique(a, return_index=True)
            for x, others in zip(each, np.split(b, starts[1:]), strict=False):
                marked[grams[first[x]:first[x + 1]]] = 1
                shared = np.array([marked[grams[first[y]:first[y + 1]]].sum() for y in others])
                marked[grams[first[x]:first[x + 1]]] = 0
                near = others[shared * (ratio.numerator + ratio.denominator) >= ratio.numerator * (sizes[x] + sizes[others])]
                links[x] += weight[near].sum()
                links[near] += weight[x]
                found.append(np.column_stack([np.full(len(near), x), near]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        while True:                                      # smallest member that links lead to
            low = tree.copy()
            np.minimum.at(low, pairs[:, 1], tree[pairs[:, 0]])
            np.minimum.at(low, pairs[:, 0], tree[pairs[:, 1]])
            low = low[low]
            if (low == tree).all():
                break
            tree = low
        digest = frame["digest"].to_numpy()
        return pd.DataFrame({"digest": digest, "links": links, "near": digest[tree]})[links > 0]
    return compare


def similar_documents(documents: DataFrame, size: int = NGRAM, threshold: float = THRESHOLD, digests: bool = False) -> DataFrame:
    """Group ``documents`` by links of similar n-grams.

    Returns, for each row, ``doc_id``, ``class_id`` (the smallest id that links
    lead to) and ``n_links`` (other rows whose similarity to it reaches
    ``threshold``, equal texts included).  Null and empty texts are equal to each
    other and similar to nothing else.  ``class_id`` is null only if no row of the
    class has an id.  With ``digests``, the rows also have the ``digest`` (MD5) of their text and ``root``,
    the digest that stands for their class.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = docs.select("doc_id", F.xxhash64("text").alias("node"), F.md5("text").alias("digest"), F.length("text").alias("chars"))
    texts = named.groupBy("node", "digest", "chars").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    keys = (docs.select(F.xxhash64("text").alias("node"), "text").mapInPandas(_bands(size), "node long, keys array<long>")
            .select("node", F.explode("keys").alias("key")).repartition("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    groups = components(keys.join(shared.hint("shuffle_hash"), "key").select("node", "low"))

    grouped = texts.join(groups, "node").select("digest", "first", "copies", "root", "chars").checkpoint()
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int")
    packs = grouped.agg(blocks).first()[0] or 1
    spread = grouped.groupBy("root").agg(blocks.alias("blocks"))
    members = (grouped.join(spread, "root")
               .withColumn("side", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("digest"), "blocks")).otherwise(0).cast("int"))
               .withColumn("pack", F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(packs)))))
    inside = docs.withColumn("digest", F.md5("text")).join(members, "digest").filter("doc_id <=> first")
    columns = "root long, pack long, blocks int, side int, digest string, copies long"
    sets = (inside.select("root", "pack", "blocks", "side", "digest", "copies", "text")
            .mapInPandas(_sets(size), f"{columns}, grams binary").filter("length(grams) > 0"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    near = (sets.withColumn("other", other)
            .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("other")
            .groupBy("blocks", "pack", "i", "j").applyInPandas(_compare(threshold), "digest string, links long, near string")
            .checkpoint())

    linked = near.groupBy("digest").agg(F.sum("links").alias("links"))
    trees = components(near.select("digest", "near"))
    classes = (texts.join(linked, "digest", "left").join(trees.select(F.col("node").alias("digest"), "root"), "digest", "left")
               .select("digest", F.coalesce("root", "digest").alias("root"), "first",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    ids = classes.groupBy("root").agg(F.min("first").alias("class_id"))
    return (named.select("doc_id", "digest").join(classes.join(ids, "root").select("digest", "class_id", "n_links", "root"), "digest")
            .select("doc_id", "class_id", "n_links", *["digest", "root"] * digests))


def similar_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return similar_documents(read_table(spark, root, "documents"))
