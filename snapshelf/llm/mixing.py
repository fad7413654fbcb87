"""Sample documents so that token shares meet targets by source, language and topic.

Iterative proportional fitting scales the token totals of all (source, language,
topic) cells to one set of target shares after the other until all hold.  The scales of
the cells, raised together until the sample has the size asked for, are the probabilities
of keeping their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.ordering import require_checkpoint_dir
from snapshelf.llm.carried import Carried
from snapshelf.llm.raking import rake_cells, value_key
from snapshelf.llm.words import chunks, split_words
from snapshelf.sources.tables import read_table

#: Most cells that are raked in memory; more are raked as a table, with the same result.
CELLS_IN_MEMORY = 100_000
#: Groups of the hashed vocabulary that serve as topics.
TOPICS = 8
#: Targets lift small cells: shares are those of the cells' tokens to this power.
TEMPER = 0.9
#: Share of the tokens that a mixture of all documents keeps.
KEEP = 0.8

DIMENSIONS = ("source", "lang", "topic")


def rake(totals: np.ndarray, places: Sequence[np.ndarray], targets: Sequence[np.ndarray],
         tolerance: float = 1e-6, sweeps: int = 1000) -> np.ndarray:
    """Scale of each cell that brings the shares of ``totals`` to the ``targets``.

    ``places[d]`` is each cell's value in dimension d and ``targets[d]`` the share of each
    value.  Values without tokens can't be reached and leave their share to the others.
    Targets that contradict each other raise an error.
    """
    scale = np.ones(len(totals))
    for _ in range(sweeps):
        worst = 0.0
        for place, target in zip(places, targets, strict=True):
            now = np.bincount(place, totals * scale, len(target))
            want = np.where(now > 0, target, 0)
            want = want / want.sum() * now.sum() if want.sum() else now
            worst = max(worst, np.abs(now - want).max(initial=0) / max(now.sum(), 1e-300))
            scale *= np.divide(want, now, out=np.zeros(len(now)), where=now > 0)[place]
        if worst <= tolerance:
            return scale
    raise ValueError(f"the target shares contradict each other: after {sweeps} sweeps they are missed by up to {worst:.2g}")


def level(totals: np.ndarray, scale: np.ndarray, keep: float) -> float:
    """Factor of ``scale`` at which the cells, none more than whole, keep the share ``keep`` of all tokens."""
    if not 0 < keep <= 1:
        raise ValueError("the share to keep must be above 0 and at most 1")
    used = np.flatnonzero((totals > 0) & (scale > 0))
    order = used[np.argsort(-scale[used], kind="stable")]
    if not len(order):
        return 1.0
    whole = np.cumsum(totals[order]) - totals[order]     # tokens of the cells of greater scale
    part = np.cumsum((totals * scale)[order][::-1])[::-1]
    factors = (keep * totals.sum() - whole) / part       # if just the cells before this one are kept whole
    fits = np.flatnonzero(factors * scale[order] <= 1)
    return float(factors[fits[0]] if len(fits) else 1 / scale[order[-1]])


def describe_topics(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and ``topic`` of each row, with the ``carry`` columns.

    The vocabulary is hashed into groups; a text's topic is the group that it uses most
    above the average of all documents, or -1 for a text without words.
    """
    require_checkpoint_dir(documents.sparkSession)
    kept = Carried(documents, ["doc_id", *carry])
    names = kept.names

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                w = split_words(batch["text"][part].tolist())
                group = (w.hashes >> np.uint64(40)).astype(np.int64) % TOPICS
                groups = np.bincount(w.text_of * TOPICS + group, minlength=len(w.counts) * TOPICS).reshape(-1, TOPICS)
                yield pd.DataFrame({"tokens": w.counts, "groups": list(groups), **{c: batch[c][part] for c in names}})

    rows = documents.select("text", *kept.inside).mapInPandas(count, f"tokens long, groups array<long>, {kept.kinds}").checkpoint()
    sums = rows.agg(*[F.sum(F.col("groups")[i]).alias(str(i)) for i in range(TOPICS)]).first()
    total = sum(s or 0 for s in sums) or 1
    over = F.array(*[F.col("groups")[i] / F.col("tokens") - F.lit((sums[i] or 0) / total) for i in range(TOPICS)])
    topic = F.when(F.col("tokens") > 0, F.array_position(over, F.array_max(over)) - 1).otherwise(-1)
    return rows.select(kept.back[0], "tokens", topic.cast("int").alias("topic"), *kept.back[1:])


def mix_documents(described: DataFrame, targets: Mapping[str, Mapping] | None = None,
                  dimensions: Sequence[str] = DIMENSIONS, seed: int = 1, keep: float | None = None,
                  in_memory: int = CELLS_IN_MEMORY) -> DataFrame:
    """Add ``wanted``, ``probability`` and ``kept`` to rows with ``doc_id``, ``tokens`` and the ``dimensions``.

    ``targets`` gives token shares by value for some dimensions (null is a value; one
    not named gets nothing); the others take the shares that they have when the tokens of
    each cell are raised to the power ``TEMPER``, so that these agree with each other.

    ``keep`` is the share of all tokens to keep.  Cells too small for their part of it are kept
    whole and fall short of their targets: ``wanted``, the probability that the targets
    ask for, is above 1 there.  Without ``keep``, as much is kept as meets all targets.  Rows
    of one id are kept or dropped together, and rows of cells without tokens are kept.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (_with_wanted(described, targets or {}, dimensions, keep, in_memory)
            .withColumn("probability", F.least("wanted", F.lit(1.0))).withColumn("kept", chance < F.col("probability")))


def _with_wanted(described: DataFrame, targets: Mapping[str, Mapping], dimensions: Sequence[str], keep: float | None, in_memory: int) -> DataFrame:
    spark = described.sparkSession
    sums = described.groupBy(*dimensions).agg(F.sum("tokens").cast("double").alias("tokens"))
    cells = sums.orderBy(*dimensions).limit(in_memory + 1).collect()
    if len(cells) > in_memory:
        return _with_wanted_of_many(described, sums, targets, dimensions, keep)
    totals = np.array([c["tokens"] or 0 for c in cells], float)
    lifted = totals ** TEMPER
    places, wanted = [], []
    for d in dimensions:
        values = {v: i for i, v in enumerate(dict.fromkeys(c[d] for c in cells))}
        place = np.array([values[c[d]] for c in cells], int)
        if d in targets:
            share = np.array([targets[d].get(v, 0) for v in values], float)
        else:
            share = np.bincount(place, lifted, len(values))
        places.append(place)
        wanted.append(share / max(share.sum(), 1e-300))
    scale = rake(totals, places, wanted)
    factor = level(totals, scale, keep) if keep is not None else 1 / max(scale[totals > 0].max(initial=0), 1e-300)
    scale = np.where(totals > 0, scale * factor, 1.0)
    kinds = ", ".join(f"k{i} {described.schema[d].dataType.simpleString()}" for i, d in enumerate(dimensions))
    known = spark.createDataFrame([(*[c[d] for d in dimensions], float(s)) for c, s in zip(cells, scale, strict=True)], f"{kinds}, wanted double")
    same = [described[d].eqNullSafe(known[f"k{i}"]) for i, d in enumerate(dimensions)]
    return described.join(F.broadcast(known), same).drop(*[f"k{i}" for i in range(len(dimensions))])


def _with_wanted_of_many(described: DataFrame, sums: DataFrame, targets: Mapping[str, Mapping], dimensions: Sequence[str], keep: float | None) -> DataFrame:
    """The same for any number of cells, which stay on Spark."""
    spark, keys = described.sparkSession, [f"_k{i}" for i in range(len(dimensions))]
    cells = (sums.select(*[value_key(F.col(d)).alias(k) for d, k in zip(dimensions, keys, strict=True)], F.coalesce("tokens", F.lit(0.0)).alias("tokens"))
             .checkpoint())
    shares = {}
    for d, k in zip(dimensions, keys, strict=True):
        if d in targets:
            given = spark.createDataFrame([(v, float(s)) for v, s in targets[d].items()], f"value {described.schema[d].dataType.simpleString()}, share double")
            shares[k] = given.select(value_key(F.col("value")).alias(k), "share")
        else:
            shares[k] = cells.groupBy(k).agg(F.sum(F.pow("tokens", F.lit(TEMPER))).alias("share"))
    known = rake_cells(cells, keys, shares, keep)
    # A cell may hold a large part of all rows; Spark splits such a key of a join between tables.
    return described.join(known, [value_key(described[d]) == known[k] for d, k in zip(dimensions, keys, strict=True)]).drop(*keys)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document in a mixture that evens out sources, languages and topics, and whether it is kept."""
    return mix_documents(describe_topics(read_table(spark, root, "documents"), ["source", "lang"]), keep=KEEP)
