"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a vector from the words before a token: the vector of the last word and the mean
of those in a window, each with its own weight per dimension.  Its products with the vectors of
all units, normalised, are the units' probabilities.  The most frequent words are units of their own.  All
other words share units by their first letters, inside which they are as likely as their
counts say, with a place for words that were never seen.

Word counts cover all texts to learn from.  Each task fits the vectors to its own texts by
noise-contrastive estimation, and the results are averaged by the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.ordering import require_checkpoint_dir
from snapshelf.llm.blocks import BLOCK, Totals, add_up, block_numbers, pack_ids, sums_between, unpack_ids, written
from snapshelf.llm.labels import held_out
from snapshelf.llm.words import chunks, mix, split_words
from snapshelf.sources.tables import read_table

#: Units of single words, and of words with like first letters; the last stands for the end of a text.
OWN, SHARED = 192, 64
#: Dimensions of the vectors, and words before a token that it is predicted from.
SIZE, WINDOW = 16, 12
#: Passes over the texts, tokens fitted or scored at once, words of noise for each, and step size.
ROUNDS, STEP, NOISE, RATE = 1, 2048, 32, 0.05
#: Tokens that a task fits at least in a pass, so that few texts are seen more often.
FEW = 1 << 19
#: Tasks whose models are averaged together.
AVERAGED = 1024

_HASH = 58                                               # bits of a key below its shared unit
_END = np.uint64((SHARED - 1) << _HASH)


def text_keys(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and end of ``texts``, and where each text starts.  A key's highest bits name its shared unit."""
    w = split_words([(t or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts])
    second = np.where(w.ends - w.starts > 1, w.data[np.minimum(w.starts + 1, len(w.data) - 1)], 0)
    letters = mix(w.data[w.starts].astype(np.uint64) << np.uint64(8) | second.astype(np.uint64)) % np.uint64(SHARED - 1)
    keys = letters << np.uint64(_HASH) | w.hashes >> np.uint64(64 - _HASH)
    return np.insert(keys, w.first[1:], _END), w.first + np.arange(len(w.first))


@dataclass
class Units:
    """The most frequent words, sorted by key, and what is known of the others by shared unit."""

    own: np.ndarray
    masses: np.ndarray       # per unit: occurrences, with one more for each shared word and for an unseen one

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.own, keys)
        found = np.append(self.own, np.uint64(0))[at] == keys if len(self.own) else np.zeros(len(keys), bool)
        return np.where(found & (at < len(self.own)), at, len(self.own) + (keys >> np.uint64(_HASH)).astype(np.int64))

    def inside(self, units: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logarithm of each word's part of its unit."""
        return np.where(units < len(self.own), 0.0, np.log((counts + 1) / self.masses[units]))


@dataclass
class Model:
    before: np.ndarray       # vector of each unit as context
    after: np.ndarray        # vector of each unit as prediction
    bias: np.ndarray
    weights: np.ndarray      # of the last word and of the mean

    @classmethod
    def start(cls, units: Units) -> Model:
        rng, n = np.random.default_rng(1), len(units.masses)
        draw = lambda: rng.normal(0, 0.1, (n, SIZE)).astype(np.float32)
        return cls(draw(), draw(), np.log(units.masses / units.masses.sum()).astype(np.float32), np.ones((2, SIZE), np.float32))

    def pack(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.before, self.after, self.bias, self.weights)])

    def unpack(self, values: np.ndarray) -> Model:
        shapes = [x.shape for x in (self.before, self.after, self.bias, self.weights)]
        parts = np.split(values.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return Model(*(p.reshape(s) for p, s in zip(parts, shapes, strict=True)))

    def context(self, last: np.ndarray, begin: np.ndarray, at: int, end: int) -> tuple[np.ndarray, ...]:
        """Predicted vectors of the tokens from ``at`` to ``end``, and what they were made of.

        ``last`` is the unit before each token and ``begin`` the first token of its text.
        """
        low = max(0, at - WINDOW + 1)
        vectors = self.before.take(last[low:end], axis=0)
        place = np.arange(at, end)
        first = np.maximum(begin[at:end], place - WINDOW + 1)
        total = np.concatenate((np.zeros((1, SIZE), np.float32), np.cumsum(vectors, axis=0)))
        size = (place - first + 1).astype(np.float32)[:, None]
        mean = (total[place + 1 - low] - total[first - low]) / size
        near = vectors[at - low:]
        return near * self.weights[0] + mean * self.weights[1], near, mean, first - low, size

    def log_probabilities(self, units: np.ndarray, last: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Normalised log-probability of each token's unit."""
        out = np.empty(len(units))
        longest = np.sqrt((self.after ** 2).sum(1).max())
        for at in range(0, len(units), STEP):
            end = min(at + STEP, len(units))
            made = self.context(last, begin, at, end)[0]
            made *= np.minimum(1, 60 / np.maximum(np.sqrt((made ** 2).sum(1)) * longest, 1e-9))[:, None]   # keeps the exponentials finite
            scores = made @ self.after.T
            scores += self.bias
            wanted = scores[np.arange(end - at), units[at:end]].copy()
            np.exp(scores, out=scores)
            out[at:end] = wanted - np.log(scores @ np.ones(scores.shape[1], np.float32))
        return out


def _added(values: np.ndarray, units: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` by unit."""
    return np.bincount((units[:, None] * SIZE + np.arange(SIZE)).ravel(), values.ravel(), n * SIZE).reshape(n, SIZE).astype(np.float32)


def _often_enough(texts: Iterator[tuple]) -> Iterator[tuple]:
    """``texts``, from the start again and again if they have few tokens."""
    held, seen = [], 0
    for text in texts:
        yield text
        seen += len(text[0])
        if seen < FEW:
            held.append(text)
    while 0 < seen < FEW:
        for text in held:
            yield text
            seen += len(text[0])


def fit(model: Model, units: Units, texts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Model:
    """Fit a copy of ``model`` to units, the units before them and the first tokens of their texts."""
    model = replace(model, **{k: v.copy() for k, v in vars(model).items()})
    n = len(model.bias)
    noise = units.masses / units.masses.sum()
    odds = np.log(NOISE * noise).astype(np.float32)
    slow = {name: np.full_like(v, 1e-6) for name, v in vars(model).items()}
    rng = np.random.default_rng(2)
    for unit, last, begin in _often_enough(texts):
        for at in range(0, len(unit), STEP):
            end = min(at + STEP, len(unit))
            target, drawn = unit[at:end], rng.choice(n, NOISE, p=noise)
            made, near, mean, first, size = model.context(last, begin, at, end)
            chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
            miss = chance((made * model.after[target]).sum(1) + model.bias[target] - odds[target]) - 1
            false = chance(made @ model.after[drawn].T + model.bias[drawn] - odds[drawn])
            back = miss[:, None] * model.after[target] + false @ model.after[drawn]
            after = _added(miss[:, None] * made, target, n)
            np.add.at(after, drawn, false.T @ made)
            low, far = max(0, at - WINDOW + 1), back * model.weights[1] / size
            total = np.concatenate((np.zeros((1, SIZE), np.float32), np.cumsum(far, axis=0)))
            place = np.arange(end - low)                 # each context word serves the tokens from itself to the last that reaches back to it
            words = total[np.searchsorted(first, place, "right")] - total[np.maximum(place - (at - low), 0)]
            words[at - low:] += back * model.weights[0]
            steps = {"before": _added(words, last[low:end], n), "after": after,
                     "bias": np.bincount(target, miss, n) + np.bincount(drawn, false.sum(0), n),
                     "weights": np.stack([(back * near).sum(0), (back * mean).sum(0)])}
            for name, step in steps.items():
                step = (step / (end - at)).astype(np.float32)
                slow[name] += step ** 2
                getattr(model, name)[...] -= RATE * step / np.sqrt(slow[name])
    return model


def score_texts(documents: DataFrame, learn: Column, rounds: int = ROUNDS) -> DataFrame:
    """Score whole texts with a model learned from the rows that ``learn`` marks.

    A text's tokens are its words, parted by ASCII white space, with A to Z in lower case, and one
    end.  Returns, for each row, ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the texts to learn from have),
    ``train_tokens``, ``base_score`` and ``score``: the text's log10 probability by word counts
    with one added, and by the model.

    A null text is an empty one, which has an end only.  Ids may be null or repeat.  Without texts to
    learn from, nothing is known and all units are as likely as each other.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block_numbers()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, BLOCK):
                keys, first = text_keys(texts[part])
                taught = batch.column("learn")[part].to_numpy(zero_copy_only=False).astype(bool)
                distinct, words = np.unique(keys, return_inverse=True)
                amounts = np.bincount(words, np.repeat(taught, np.diff(first)), len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "block": next(number), **pack_ids(batch.column("doc_id")[part]), "learn": taught.tobytes(), "texts": first.astype(np.int64).tobytes(),
                    "words": words.astype(np.int32).tobytes(), "keys": distinct.tobytes(), "amounts": amounts.tobytes()}])

    blocks = written(documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        describe, "block long, ids binary, no_id binary, learn binary, texts binary, words binary, keys binary, amounts binary"), "language")
    totals = add_up(blocks)
    groups = totals.groups

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["totals"], strict=True):
                keys, counts = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)
                top = np.lexsort((keys, -counts))[:OWN]
                yield pd.DataFrame({"key": keys[top], "n": counts[top]})

    def by_unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["totals"], strict=True):
                keys, counts = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)
                unit, known = (keys >> np.uint64(_HASH)).astype(np.int64), counts > 0
                yield pd.DataFrame({"unit": np.arange(SHARED), "n": np.bincount(unit, counts, SHARED).astype(np.int64), "words": np.bincount(unit[known], minlength=SHARED)})

    distinct = totals.distinct()
    top = distinct.mapInPandas(frequent, "key long, n long").filter("n > 0").orderBy(F.desc("n"), "key").limit(OWN).toPandas()
    sums = distinct.mapInPandas(by_unit, "unit int, n long, words long").groupBy("unit").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas()
    n, words = np.zeros(SHARED, np.int64), np.zeros(SHARED, np.int64)
    n[sums["unit"]], words[sums["unit"]] = sums["n"], sums["words"]
    all_tokens, all_words = int(n.sum()), int(words.sum())
    own = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(own)
    shared = (own >> np.uint64(_HASH)).astype(np.int64)
    rest = n + words - np.bincount(shared, top["n"] + 1, SHARED) + 1
    units = Units(own[order], np.concatenate([top["n"].to_numpy()[order], rest]).astype(np.float64))

    def tokens(row: dict, known: Units) -> tuple[np.ndarray, ...]:
        """Units of a block's tokens, those before them, and the first token of each one's text."""
        first = np.frombuffer(row["texts"], np.int64)
        unit = known.of(np.frombuffer(row["keys"], np.uint64))[np.frombuffer(row["words"], np.int32)]
        last = np.roll(unit, 1)
        last[first[:-1]] = known.of(np.array([_END]))[0]
        return unit, last, np.repeat(first[:-1], np.diff(first))

    model = Model.start(units)
    for _ in range(rounds):
        shared_model = spark.sparkContext.broadcast((model, units))      # of fixed size

        def learn_here(batches: Iterator[pa.RecordBatch], shared_model=shared_model) -> Iterator[pa.RecordBatch]:
            start, known = shared_model.value
            seen = 0

            def texts() -> Iterator[tuple[np.ndarray, ...]]:
                nonlocal seen
                for batch in batches:
                    for row in batch.to_pylist():
                        unit, last, begin = tokens(row, known)
                        size = np.diff(np.frombuffer(row["texts"], np.int64))
                        taught = np.frombuffer(row["learn"], bool)
                        mine = np.repeat(taught, size)
                        size = size[taught]
                        seen += size.sum()
                        yield unit[mine], last[mine], np.repeat(np.cumsum(size) - size, size)

            fitted = fit(start, known, texts())
            if seen:
                yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId() // AVERAGED, "seen": int(seen), "model": fitted.pack().tobytes()}])

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(m, np.float32) * float(s) for m, s in zip(rows["model"], rows["seen"], strict=True)) / rows["seen"].sum()
            return pd.DataFrame({"task": rows["task"].iloc[:1], "seen": [rows["seen"].sum()], "model": [total.astype(np.float32).tobytes()]})

        kind = "task long, seen long, model binary"
        fitted = blocks.select("texts", "words", "keys", "learn").mapInArrow(learn_here, kind).groupBy("task").applyInPandas(average, kind).toPandas()
        if len(fitted):
            model = model.unpack(np.frombuffer(average(fitted.sort_values("task"))["model"].iloc[0], np.float32))
    ready = spark.sparkContext.broadcast((model, units))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = ready.value
        for batch in batches:
            for row in batch.to_pylist():
                keys, words, first = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["words"], np.int32), np.frombuffer(row["texts"], np.int64)
                counts = Totals.of(keys, row["parts"], groups)
                unit, last, begin = tokens(row, known)
                by_count = np.log10((counts + 1) / (all_tokens + all_words + 1))
                by_model = (fitted.log_probabilities(unit, last, begin) + known.inside(known.of(keys), counts)[words]) / np.log(10)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": unpack_ids(row["ids"], row["no_id"]), "n_tokens": np.diff(first), "n_known": sums_between((counts > 0).astype(np.int64)[words], first),
                    "train_tokens": np.full(len(first) - 1, all_tokens), "base_score": sums_between(by_count[words], first), "score": sums_between(by_model, first)})

    return (totals.beside(blocks.select("block", "ids", "no_id", "texts", "words", "keys")).drop("block")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fold."""
    scored = score_texts(read_table(spark, root, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
