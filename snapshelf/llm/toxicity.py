"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over all its terms, in which those count most that toxic
and clean examples use at different rates.  Terms are words and the first bytes of longer
words, so other endings of a known stem count too.  The examples nearest by cosine are
found exactly and vote by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.ordering import require_checkpoint_dir
from snapshelf.llm.carried import Carried
from snapshelf.llm.labels import examples, held_out
from snapshelf.llm.words import chunks, prefix_hashes, split_words
from snapshelf.sources.tables import read_table

#: Most labelled examples that a model holds.
MAX_EXAMPLES = 20_000
#: Weight of a term that toxic and clean examples use alike, beside the distance of its rates.
NEUTRAL = 0.1
#: Bytes of the word beginnings that count as terms.
STEMS = (4, 5, 6, 7, 8)
#: Neighbours that vote, and weight of the overall rate beside them.
NEIGHBOURS, PRIOR = 15, 0.5
#: Light terms, and the groups by which their share of a cosine is bounded.
WIDE, GROUPS = 8192, 256
#: Most examples whose cosine is summed one by one, texts compared at once, and most error of a cosine in single precision.
MANY, TOGETHER, ROUNDING = 1000, 128, 2e-5
#: A document is flagged if its score reaches this.
THRESHOLD = 0.7

_BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def distinct_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All distinct term hashes in ``texts``; then text, number among these and count of every distinct term of each text, in that order."""
    w = split_words([(t or "").lower() for t in texts], _BREAKS)
    text, terms = [w.text_of], [w.hashes]
    for size in STEMS:
        at, hashes = prefix_hashes(w, size)
        text.append(text[0][at])
        terms.append(hashes)
    text, terms = np.concatenate(text).astype(np.min_scalar_type(len(texts))), np.concatenate(terms).view(np.int64)
    order = np.argsort(terms)
    text, terms = text[order], terms[order]
    new = _changes(terms)
    number = np.repeat(np.arange(len(new), dtype=np.int32), np.diff(np.append(new, len(terms))))
    order = np.argsort(text, kind="stable")              # short numbers are sorted in one pass over their bytes
    text, number = text[order], number[order]
    at = _changes(text, number)
    return terms[new], text[at].astype(np.int64), number[at], np.diff(np.append(at, len(text)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the row before, the first included."""
    if not len(columns[0]):
        return np.arange(0)
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], 0)))


def term_weights(total: int, found: np.ndarray, size: int, examples: np.ndarray, toxic: np.ndarray, positive: int) -> np.ndarray:
    """Weight of each term of the examples, and at the end that of a term that no example has.

    ``found`` of ``total`` documents have a term, and so have ``examples`` of the ``size``
    examples and ``toxic`` of the ``positive`` toxic ones.  The inverse document frequency counts
    more the further the shares among toxic and clean examples are apart, but never nothing.
    """
    examples, toxic = np.append(examples, 0.0), np.append(toxic, 0.0)
    idf = np.log((total + 1) / np.append(np.maximum(found, 1), (total + 1) / (size + 1)))
    rate = (positive + 1) / (size + 2)
    apart = np.log((toxic + rate) / (positive + 1)) - np.log((examples - toxic + 1 - rate) / (size - positive + 1))
    return np.maximum(idf, 1e-3) * (NEUTRAL + np.abs(apart))


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, as many as its ``size``, one span after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


class ExampleIndex:
    """Exact nearest examples by cosine.

    Most shared terms are frequent words that hardly weigh anything.  For the ``wide`` terms with
    the least weight for their number of examples, a cosine's share is only bounded: in each group of such terms it is at most
    the product of both texts' lengths.  The shares of all other terms are summed from postings in single precision.
    Whatever can then be among the nearest is compared over all terms in double precision.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, wide: int = WIDE):
        self.ids, self.labels, self.idf, self.wide = ids, labels, idf, wide
        sizes = np.array([len(t) for t, _ in vectors], int)
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        self.terms = np.concatenate([np.empty(0, np.int32), *[t for t, _ in vectors]]).astype(np.int32, copy=False)
        self.counts = np.concatenate([np.empty(0, np.uint8), *[n for _, n in vectors]])
        self.rate = (labels.sum() + 1) / (len(labels) + 2)
        self.blank = (labels[sizes == 0].sum() + self.rate) / ((sizes == 0).sum() + 1)      # share of toxic texts without words
        self.lengths = None

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit vector of term counts."""
        w = self._weights(terms, counts)
        return w / self._length(w)

    def _weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts.astype(float))) * self.idf[terms]

    @staticmethod
    def _length(weights: np.ndarray) -> float:
        return max(np.sqrt((weights * weights).sum()), 1e-12)

    def _group_lengths(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Length of a vector in each group of light terms."""
        return np.sqrt(np.bincount(self.group[terms], weights * weights, GROUPS + 1)[:GROUPS])

    def _prepare(self) -> None:
        """Postings and lengths, made where they are used, as they are larger than what they come from."""
        often = np.bincount(self.terms, minlength=len(self.idf))
        light = np.argsort(self.idf / np.maximum(often, 1), kind="stable")[:self.wide]
        self.group = np.full(len(self.idf), GROUPS, np.int16)
        self.group[light] = np.arange(len(light)) % GROUPS
        self.bounds, lengths = np.zeros((len(self.ids), GROUPS), np.float32), np.ones(len(self.ids))
        weights = np.empty(len(self.terms), np.float32)
        for i, (a, b) in enumerate(zip(self.first[:-1], self.first[1:], strict=True)):
            w = self._weights(self.terms[a:b], self.counts[a:b])
            lengths[i] = self._length(w)
            weights[a:b] = w = w / lengths[i]
            self.bounds[i] = self._group_lengths(self.terms[a:b], w)
        order = np.argsort(self.terms, kind="stable")
        self.weight = weights[order]
        self.example = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.first))[order]
        self.posted, self.start, self.lengths = often, np.cumsum(often) - often, lengths

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples and their cosines; of equally near ones the first."""
        return self.nearest_of([(terms, counts)], k)[0]

    def nearest_of(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """:meth:`nearest` for several texts at once."""
        if self.lengths is None:
            self._prepare()
        queries = [self.weigh(t, n) for t, n in vectors]
        groups = np.array([self._group_lengths(t, q) for (t, _), q in zip(vectors, queries, strict=True)], np.float32).reshape(-1, GROUPS)
        full, held, out = np.empty(len(self.idf)), np.zeros(len(self.idf), bool), []
        for bounds, (terms, _), query in zip(groups @ self.bounds.T, vectors, queries, strict=True):
            light = self.group[terms] < GROUPS
            sums = self._shares(terms[~light], query[~light])
            near = self._candidates(sums, sums + bounds, k)
            if len(near) > MANY:
                sums = sums + self._shares(terms[light], query[light])
                near = self._candidates(sums, sums, k)
            full[terms], held[terms] = query, True
            exact = self._cosines(near, full, held)
            held[terms] = False
            order = np.lexsort((self.ids[near], -exact.round(12)))[:k]
            order = order[exact[order] > 0]
            out.append((near[order], exact[order]))
        return out

    def _shares(self, terms: np.ndarray, query: np.ndarray) -> np.ndarray:
        """What ``terms`` add to the cosine with each example."""
        size = self.posted[terms]
        at = spans(self.start[terms], size)
        return np.bincount(self.example[at], self.weight[at] * np.repeat(query.astype(np.float32), size), len(self.ids))

    @staticmethod
    def _candidates(least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
        """Examples that can be among the ``k`` nearest if their cosines lie between ``least`` and ``most``."""
        columns = 32 * k
        if len(least) > 4 * columns:                     # the largest value of each column holds nearly all of the largest
            least = least[:len(least) // columns * columns].reshape(-1, columns).max(0)
        bar = np.partition(least, -k)[-k] - ROUNDING if len(least) > k else 0
        return np.flatnonzero((most >= bar) & (most > 0))

    def _cosines(self, examples: np.ndarray, query: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Cosines with some examples, given the weight of every term in the text."""
        size = self.first[examples + 1] - self.first[examples]
        at = spans(self.first[examples], size)
        shared = np.flatnonzero(held[self.terms[at]])
        at, of = at[shared], np.repeat(np.arange(len(examples)), size)[shared]
        shares = self._weights(self.terms[at], self.counts[at]) * query[self.terms[at]]
        return np.bincount(of, shares, len(examples)) / self.lengths[examples]

    def vote(self, best: np.ndarray, near: np.ndarray) -> tuple[float, list[int]]:
        """Score, and the ids of the nearest toxic examples.  It depends on the text alone: an example with the same text votes too."""
        toxic = self.labels[best] > 0
        return float((near[toxic].sum() + PRIOR * self.rate) / (near.sum() + PRIOR)), self.ids[best][toxic][:3].tolist()


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts of one text, in as few bytes each as the largest needs: nearly always one."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpack_counts(packed: memoryview, terms: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(terms, 1) or 1}")


def _known_terms(texts: pd.Series, known: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of ``texts`` with text, place in ``known`` (its length if not there) and count of each term."""
    for part in chunks(texts):
        terms, text, number, counts = distinct_terms(texts[part].tolist())
        place = np.searchsorted(known, terms)
        place[np.append(known, 0)[place] != terms] = len(known)
        yield part, text, place[number], counts


def score_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Score ``documents`` by their nearest examples in ``labels`` (doc_id, toxic 0 or 1).

    Returns, for each row, ``doc_id``, ``score`` (0 to 1, higher is more toxic) and
    ``evidence``, the ids of the nearest toxic examples.  At most ``max_examples`` labelled
    documents are examples; document frequencies cover all documents.  A text
    without words, a null one included, scores the rate of toxic texts among such examples.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)
    docs = documents.select(F.col("doc_id").alias("id"), "text")
    chosen = docs.join(F.broadcast(examples(labels, "toxic", max_examples)), "id").groupBy("id").agg(F.max("label").alias("label"), F.min("text").alias("text")).checkpoint()

    def list_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                yield pd.DataFrame({"term": distinct_terms(batch["text"][part].tolist())[0]})

    column = lambda frame, name: frame.column(name).to_numpy()
    terms = np.sort(column(chosen.mapInPandas(list_terms, "term long").distinct().toArrow(), "term"))
    shared = spark.sparkContext.broadcast(terms)         # bounded by the number of examples, like the index

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rows = shared.value, 0
        found = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            rows += len(batch)
            for _, _, place, _ in _known_terms(batch["text"], known):
                found += np.bincount(place, minlength=len(found))
        found[-1] = rows                                 # the last place counts the documents
        at = np.flatnonzero(found)
        yield pd.DataFrame({"term": at, "n": found[at]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, text, place, counts in _known_terms(batch["text"], shared.value):
                edge = np.searchsorted(text, np.arange(1, len(batch["text"][part])))
                yield pd.DataFrame({"id": batch["id"][part], "label": batch["label"][part], "terms": [t.astype(np.int32).tobytes() for t in np.split(place, edge)],
                                    "counts": [pack_counts(n) for n in np.split(counts, edge)]})

    sums = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1, np.int64)
    found[column(sums, "term")] = column(sums, "n")

    def example_index() -> ExampleIndex:
        """What it is made from is as large as the index, and must be gone before that is sent out."""
        rows = chosen.mapInPandas(pack, "id long, label int, terms binary, counts binary").toArrow()
        ids, given, vectors = column(rows, "id"), column(rows, "label").astype(np.int64), []
        having = np.zeros((2, len(terms)), np.int64)     # clean and toxic examples with each term
        for packed, number, label in zip(rows.column("terms"), rows.column("counts"), given, strict=True):
            t = np.frombuffer(packed.as_buffer(), np.int32)
            vectors.append((t, unpack_counts(memoryview(number.as_buffer()), len(t))))
            having[int(label > 0), t] += 1
        weights = term_weights(int(found[-1]), found[:-1], len(ids), having.sum(0), having[1], int((given > 0).sum()))
        return ExampleIndex(ids.copy(), given, vectors, weights)

    ready = spark.sparkContext.broadcast(example_index())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, seen = ready.value, {}
        for batch in batches:
            for part, text, place, counts in _known_terms(batch["text"], shared.value):
                edge = np.searchsorted(text, np.arange(1, len(batch["text"][part])))
                vectors = list(zip(np.split(place, edge), np.split(counts, edge), strict=True))
                keys = [hash(t.tobytes() + n.tobytes()) for t, n in vectors]
                if len(seen) > 10_000:
                    seen.clear()
                new = list({k: v for k, v in zip(keys, vectors, strict=True) if k not in seen}.items())
                for lo in range(0, len(new), TOGETHER):
                    some = new[lo:lo + TOGETHER]
                    seen.update(zip([k for k, _ in some], index.nearest_of([v for _, v in some], NEIGHBOURS), strict=True))
                votes = [index.vote(*seen[k]) if len(t) else (float(index.blank), []) for k, (t, _) in zip(keys, vectors, strict=True)]
                yield batch[names][part].assign(score=[s for s, _ in votes], evidence=[e for _, e in votes])

    kept = Carried(documents, ["doc_id"])
    names = kept.names
    return documents.select("text", *kept.inside).mapInPandas(score, f"{kept.kinds}, score double, evidence array<long>").select(*kept.back, "score", "evidence")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by the labelled examples outside the held-out fold."""
    scored = score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels").filter(~held_out(3, 1)))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
