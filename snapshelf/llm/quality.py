"""Quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(shares of character classes, repeated words, line and word lengths) and by
numeric metadata columns.  The machine adds to the weight of every feature a
low-rank interaction of every pair of features.  With the factors ``v`` of the
features ``x``, the sum over all pairs is half of ``(sum v x)**2 - sum (v x)**2``
per factor, so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.labels import examples, held_out
from snapshelf.llm.words import chunks, split_words
from snapshelf.sources.tables import read_table

#: Most labelled texts a machine is fitted on.
MAX_EXAMPLES = 20_000
#: Size of the hashed vocabulary (a power of two).
BUCKETS = 1 << 14
RANK = 6
#: Least number of steps of a fit, so that few examples are seen more often.
STEPS = 100
#: A document is kept if its score reaches this.
THRESHOLD = 0.3

_MARKS = b"#$%&*|!?.,;:-_/\\<>{}[]()@=+\"'~^`"
#: Byte classes whose shares describe a text: each mark, capitals, small letters, digits, line ends, others.
_CLASS = np.full(256, len(_MARKS) + 4, np.int64)
for _i, _b in enumerate(_MARKS):
    _CLASS[_b] = _i
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[10] = (len(_MARKS) + _i for _i in range(4))
_N_CLASSES = len(_MARKS) + 5
N_STRUCTURE = _N_CLASSES + 7


def text_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and structure of ``texts``.

    Returns the vocabulary bucket of each word, the first word of each text
    (and the number of words at the end), and one row of statistics per text.
    """
    w = split_words(texts)
    n, counts = len(texts), w.counts
    sizes = np.maximum(np.diff(w.offsets) - 1, 1)
    text_of_byte = np.repeat(np.arange(n), np.diff(w.offsets))
    shares = np.bincount(text_of_byte * _N_CLASSES + _CLASS[w.data], minlength=n * _N_CLASSES)
    shares = shares.reshape(n, _N_CLASSES) / sizes[:, None]
    text_of = w.text_of
    repeats = np.zeros(len(w.hashes), bool)
    repeats[1:] = (w.hashes[1:] == w.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    lengths = w.ends - w.starts
    per_text = lambda values: np.bincount(text_of, values, n) / np.maximum(counts, 1)
    mean = per_text(lengths)
    rest = [np.log1p(counts), np.log1p(sizes), per_text(repeats), mean,
            np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2) - mean ** 2, 0)),
            per_text(lengths == 1), counts == 0]
    return ((w.hashes & np.uint64(BUCKETS - 1)).astype(np.int64), w.first,
            np.column_stack([np.sqrt(shares), *rest]).astype(np.float32))


@dataclass
class QualityModel:
    """A fitted machine: structure and metadata come first in the weights, then the hashed words."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray    # per feature
    factors: np.ndarray    # per feature and rank

    def dense(self, structure: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.clip((np.hstack([structure, metadata]) - self.centre) / self.spread, -6, 6)

    def score(self, buckets: np.ndarray, first: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-self._sums(buckets, first, dense)))

    def _sums(self, buckets, first, dense):
        d = dense.shape[1]
        scale = (1 / np.sqrt(np.maximum(np.diff(first), 1))).astype(np.float32)
        # A bucket is one feature of a text, however often its words occur.
        cells, often = np.unique(np.repeat(np.arange(len(scale)), np.diff(first)) * BUCKETS + buckets, return_counts=True)
        text, buckets = cells // BUCKETS, cells % BUCKETS
        first, often = np.searchsorted(text, np.arange(len(scale) + 1)), often * scale[text]
        linear = dense @ self.weights[:d] + _sum_by_text(self.weights[d:][buckets] * often, first)
        total = dense @ self.factors[:d]
        squares = dense ** 2 @ self.factors[:d] ** 2
        for k in range(self.factors.shape[1]):   # one factor at a time bounds memory
            v = self.factors[d:, k][buckets] * often
            total[:, k] += _sum_by_text(v, first)
            squares[:, k] += _sum_by_text(v * v, first)
        return self.bias + linear + 0.5 * (total ** 2 - squares).sum(1)


def _sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return (total[first[1:]] - total[first[:-1]]).astype(np.float32)


def _metadata(frame: pd.DataFrame, n: int) -> np.ndarray:
    """Metadata columns on a log scale, each with a flag for nulls."""
    columns = []
    for i in range(n):
        v = pd.to_numeric(frame[f"m{i}"], errors="coerce").to_numpy(np.float64, na_value=np.nan)
        columns += [np.sign(v) * np.log1p(np.abs(v)), np.isnan(v)]
    return np.nan_to_num(np.column_stack(columns)).astype(np.float32) if columns else np.zeros((len(frame), 0), np.float32)


def _inputs(documents: DataFrame, metadata: Sequence[str], *more) -> DataFrame:
    return documents.select(F.col("doc_id").alias("id"), F.col("text"), *more,
                            *[F.col(f"`{c}`").cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (),
                max_examples: int = MAX_EXAMPLES, epochs: int = 12, seed: int = 1) -> QualityModel:
    """Fit a machine to ``labels`` (doc_id, quality 0 or 1) of ``documents``.

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id; they alone reach the driver, as feature arrays.  Null labels,
    ids and texts are left out.  Without examples of both kinds every text scores
    the share of good examples (1 if there are none).
    """
    n = len(metadata)
    chosen = examples(labels, "quality", max_examples).withColumnRenamed("label", "good")
    rows = _inputs(documents, metadata).filter("text IS NOT NULL").join(F.broadcast(chosen), "id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                frame = batch[part]
                buckets, first, structure = text_features(frame["text"].tolist())
                extra = _metadata(frame, n)
                yield pd.DataFrame({
                    "id": frame["id"].to_numpy(), "good": frame["good"].to_numpy(),
                    "words": [np.unique(buckets[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)],
                    "dense": [row.tobytes() for row in np.hstack([structure, extra])],
                }).assign(counts=lambda f: [c.astype(np.int32).tobytes() for _, c in f["words"]],
                          words=lambda f: [u.astype(np.int32).tobytes() for u, _ in f["words"]])

    found = rows.mapInPandas(describe, "id long, good int, words binary, counts binary, dense binary").collect()
    found.sort(key=lambda r: (r["id"], r["words"], r["dense"]))
    return _fit(found, tuple(metadata), epochs, seed)


def _fit(rows: list, metadata: tuple[str, ...], epochs: int, seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    d = N_STRUCTURE + 2 * len(metadata)
    good = np.array([float(r["good"] > 0) for r in rows], np.float32)
    rate = (good.sum() + 1) / (len(good) + 1)
    model = QualityModel(metadata, np.zeros(d, np.float32), np.ones(d, np.float32), float(np.log(rate / (1 - rate + 1e-6))),
                         np.zeros(d + BUCKETS, np.float32), np.zeros((d + BUCKETS, RANK), np.float32))
    if not 0 < good.mean() < 1 if len(good) else True:
        return model
    dense = np.array([np.frombuffer(r["dense"], np.float32) for r in rows])
    model.centre, model.spread = dense.mean(0), dense.std(0) + 0.01
    dense = model.dense(dense, np.zeros((len(dense), 0), np.float32))
    words = [np.frombuffer(r["words"], np.int32) for r in rows]
    counts = [np.frombuffer(r["counts"], np.int32) for r in rows]
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    slow_w, slow_v = np.full(d + BUCKETS, 1e-6, np.float32), np.full_like(model.factors, 1e-6)
    weight = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean())) ** 0.5
    for _ in range(max(epochs, STEPS * 256 // len(rows))):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            pick = order[at:at + 256]
            sizes = np.array([len(words[i]) for i in pick])
            doc = np.repeat(np.arange(len(pick)), sizes)
            idx = np.concatenate([words[i] for i in pick]) + d
            tf = np.concatenate([counts[i] for i in pick]).astype(np.float32)
            tf /= np.sqrt(np.maximum(np.bincount(doc, tf, len(pick)), 1))[doc]
            x = dense[pick]
            v, vd = model.factors[idx], model.factors[:d]
            first = np.concatenate(([0], np.cumsum(sizes)))
            vx = v * tf[:, None]
            total = x @ vd + np.column_stack([_sum_by_text(vx[:, k], first) for k in range(RANK)])
            squares = x ** 2 @ vd ** 2 + np.column_stack([_sum_by_text(vx[:, k] ** 2, first) for k in range(RANK)])
            z = model.bias + x @ model.weights[:d] + _sum_by_text(model.weights[idx] * tf, first) + 0.5 * (total ** 2 - squares).sum(1)
            g = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - good[pick]) * weight[pick] / len(pick)).astype(np.float32)
            gw, gv = np.zeros_like(model.weights), np.zeros_like(model.factors)
            gw[:d] = g @ x
            gw[d:] = np.bincount(idx - d, g[doc] * tf, BUCKETS)
            gv[:d] = x.T @ (g[:, None] * total) - (g @ x ** 2)[:, None] * vd
            pair = g[doc][:, None] * (tf[:, None] * total[doc] - (tf ** 2)[:, None] * v)
            for k in range(RANK):
                gv[d:, k] = np.bincount(idx - d, pair[:, k], BUCKETS)
            gw += 1e-5 * model.weights
            gv += 1e-5 * model.factors
            slow_w += gw ** 2
            slow_v += gv ** 2
            model.weights -= 0.1 * gw / np.sqrt(slow_w)
            model.factors -= 0.02 * gv / np.sqrt(slow_v)
            model.bias -= 0.5 * float(g.sum())
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Score (0 to 1, higher is better) of whole texts, as a column.

    A null text scores like an empty one.  The metadata columns of the model must be there.
    """
    shared = spark.sparkContext.broadcast(model)         # fixed size

    def score(texts: pd.Series, metadata: pd.DataFrame) -> pd.Series:
        m, out = shared.value, []
        for part in chunks(texts, 1 << 20):
            buckets, first, structure = text_features(texts[part].tolist())
            dense = m.dense(structure, _metadata(metadata[part], len(m.metadata)))
            out.append(m.score(buckets, first, dense).astype(float))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    score.__annotations__ = {"texts": pd.Series, "metadata": pd.DataFrame, "return": pd.Series}
    columns = [F.col(f"`{c}`").cast("double").alias(f"m{i}") for i, c in enumerate(model.metadata)]
    return F.pandas_udf(score, "double")(F.col(text), F.struct(*(columns or [F.lit(None).cast("double").alias("m0")])))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, one row per row of ``documents``."""
    return documents.select("doc_id", quality_score(documents.sparkSession, model).alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a machine fitted to the labels outside the held-out fold."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(documents, labels.filter(~held_out(5, 0)), metadata=("n_chars",))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
