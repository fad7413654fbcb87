"""Exact nearest binary codes by multi-index hashing.

Codes are cut into segments of 16 bits, each with its own table.  A query looks
up its segments, then their neighbours at a radius of 1 bit, 2 bits and so on, one
segment at a time.  After segment j (from 0) of m at radius r, every code within
m * r + j bits has been met, because a farther split would need more bits.  A query
is done once its k-th distance lies within that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.carried import Carried
from snapshelf.sources.tables import read_table

#: Neighbours returned for a query.
NEAREST = 10
#: Codes and queries that one task compares at a time.
BLOCK, QUERIES = 1 << 15, 1 << 12
#: Bits in a segment.
SEGMENT = 16


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``code`` of each vector: one bit per value, 1 if it is above zero.

    Codes are filled up with zeros to whole segments.  Null and NaN values give 0, a
    null vector gives a null code.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [None if v is None else np.packbits(np.resize(np.array(v, float) > 0, len(v)), bitorder="little") for v in batch["vector"]]
            yield batch[names].assign(**{"code": [None if c is None else c.tobytes() + b"\0" * (len(c) % 2) for c in codes]})

    kept = Carried(vectors, [key])
    names = kept.names
    return vectors.select(F.col(f"`{vector}`").alias("vector"), *kept.inside).mapInPandas(sign, f"{kept.kinds}, code binary").select(kept.back[0].cast("long").alias("id"), "code")


def _masks() -> list[np.ndarray]:
    values = np.arange(1 << SEGMENT, dtype=np.uint16)
    bits = np.bitwise_count(values)
    return [values[bits == r] for r in range(SEGMENT + 1)]


def search(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, id and distance of the ``k`` nearest codes (rows of 16-bit segments), nearest first.

    Of equally near codes the smaller ids come first.
    """
    masks, m = _masks(), codes.shape[1]
    order = np.argsort(codes, axis=0, kind="stable")
    edges = [np.searchsorted(codes[order[:, s], s], np.arange((1 << SEGMENT) + 1)) for s in range(m)]
    k = min(k, len(codes))
    best = np.empty((3, 0), np.int64)                    # query, distance, position
    active, done = np.arange(len(queries)), []
    for radius in range(SEGMENT + 1):
        for s in range(m):
            for mask in np.array_split(masks[radius], max(1, len(masks[radius]) * len(active) >> 20)):
                value = (queries[active, s][:, None] ^ mask).ravel().astype(np.int64)
                lo, n = edges[s][value], edges[s][value + 1] - edges[s][value]
                query = np.repeat(np.repeat(active, len(mask)), n)
                at = order[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum()), s]
                distance = np.bitwise_count(codes[at] ^ queries[query]).sum(1, dtype=np.int64)
                best = np.hstack([best, [query, distance, at]])
                best = best[:, np.lexsort((best[2], ids[best[2]], best[1], best[0]))]
                best = best[:, np.concatenate(([True], (best[:, 1:] != best[:, :-1]).any(0)))] if best.shape[1] else best
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best = best[:, rank < k]
            count = np.bincount(best[0], minlength=len(queries))
            last = np.zeros(len(queries), np.int64)
            np.maximum.at(last, best[0], best[1])
            over = (count >= k) & (last <= m * radius + s)
            ready = over[best[0]]
            done.append(best[:, ready])
            best, active = best[:, ~ready], active[~over[active]]
            if not len(active):
                found = np.hstack(done)
                return found[0], ids[found[2]], found[1]
    found = np.hstack([*done, best])
    return found[0], ids[found[2]], found[1]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, exactly.

    Both inputs have ``id`` and ``code``.  Returns, for each distinct query, ``id``,
    ``neighbours`` (ids, nearest first; of equally near ones the smaller) and
    ``distances``.  Codes are compared with codes of the same length; a query
    without a code, or without others to compare, has empty lists.  Blocks of
    queries meet blocks of codes, so tasks stay equally small at any size.
    """
    def blocks(frame: DataFrame, size: int) -> int:
        return max(1, -(-frame.count() // size))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    n_codes, n_queries = blocks(codes, BLOCK), blocks(queries, QUERIES)
    width = F.length("code").alias("width")
    left = codes.filter("id IS NOT NULL AND length(code) > 0").distinct().select(
        "id", "code", width, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_codes)).alias("block"),
        every(n_queries).alias("part"))
    right = queries.filter("length(code) > 0").distinct().select(
        F.col("id").alias("query"), F.col("code").alias("asked"), F.length("code").alias("wide"), every(n_codes).alias("against"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n_queries)).alias("share"))

    def compare(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(codes) or not len(queries):
            return pd.DataFrame({"id": [], "code": [], "neighbour": [], "distance": []})
        read = lambda values: np.frombuffer(b"".join(values), np.uint16).reshape(len(values), -1)
        query, ids, distance = search(read(codes["code"]), codes["id"].to_numpy(), read(queries["asked"]), k)
        return pd.DataFrame({"id": queries["query"].to_numpy()[query], "code": queries["asked"].to_numpy()[query], "neighbour": ids, "distance": distance})

    found = left.groupBy("width", "block", "part").cogroup(right.groupBy("wide", "against", "share")).applyInPandas(
        compare, "id long, code binary, neighbour long, distance int")
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k)
    merged = found.groupBy("id", "code").agg(best.alias("best"))
    asked = queries.distinct().alias("q").join(merged.alias("m"), F.expr("q.id <=> m.id AND q.code <=> m.code"), "left")
    near = F.coalesce("m.best", F.array().cast("array<struct<distance:int,neighbour:bigint>>"))
    return asked.select("q.id", near.alias("best")).select("id", F.col("best.neighbour").alias("neighbours"), F.col("best.distance").alias("distances"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Nearest sign codes, among all embeddings, of every embedding whose id is divisible by 50."""
    codes = sign_codes(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.filter("id % 50 = 0"))
