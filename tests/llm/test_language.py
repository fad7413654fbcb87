"""Counts are exact, probabilities add up to one, and the model learns from context."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from snapshelf.llm.language import SHARED, Model, Units, fit, score_texts, text_keys

SCHEMA = "doc_id long, text string, teach boolean, block string, keys int"


def made_up_texts(n, seed=5):
    """Sentences in two invented languages that share no words."""
    rng = random.Random(seed)
    words = [[c + v + t for c in part for v in "aeiou" for t in ("", "n", "st")] for part in ("bdfgk", "lmprz")]
    return [" ".join(rng.choices(words[i % 2], k=rng.randrange(5, 60))) for i in range(n)]


def test_counts_match_a_recount_and_context_helps(spark):
    texts = [*made_up_texts(600), None, "", "BAN ban", "never seen  words", "ban " * 30_000]
    rows = [(None if i == 3 else (1 << 60) + i, t, i % 4 > 0 if i else None, "x", 1) for i, t in enumerate(texts)]
    rows.append(rows[10])
    tokens = lambda t: [*re.findall("[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for r in rows if r[2] for w in tokens(r[1]))
    total = sum(counts.values())
    want = []
    for doc_id, text, *_ in rows:
        mine = tokens(text)
        want.append((str(doc_id), len(mine), sum(counts[w] > 0 for w in mine), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine)))
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("teach")).collect()
    found = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in got)
    for a, b in zip(found, sorted(want), strict=True):
        assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9)
    new = [r for r in got if r["doc_id"] and (r["doc_id"] - (1 << 60)) % 4 == 0 and r["n_tokens"] < 100]
    assert sum(r["score"] for r in new) > 0.95 * sum(r["base_score"] for r in new)


def test_probabilities_add_up_to_one():
    keys, first = text_keys(made_up_texts(300))
    distinct, counts = np.unique(keys, return_counts=True)
    own = np.sort(distinct[np.argsort(-counts)[:40]])
    often = dict(zip(distinct.tolist(), counts.tolist(), strict=True))
    masses = np.ones(SHARED)
    for k, n in often.items():
        masses[k >> 58] += 0 if k in own else n + 1
    units = Units(own, np.concatenate([[often[k] for k in own.tolist()], masses]))
    unit = units.of(keys)
    last, begin = np.roll(unit, 1), np.repeat(first[:-1], np.diff(first))
    model = fit(Model.start(units), units, iter([(unit, last, begin)]))
    # The same context before every unit: all units together, and all words inside them with an unseen one.
    n = len(units.masses)
    context = np.tile(unit[:5], (n, 1))
    context[:, -1] = np.arange(n)
    before = np.tile(unit[4:9], (n, 1))
    logs = model.log_probabilities(context.ravel(), before.ravel(), np.repeat(np.arange(n) * 5, 5)).reshape(n, 5)[:, -1]
    assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-4)
    inside = np.exp(units.inside(units.of(distinct), counts))
    parts = np.bincount(units.of(distinct), inside, n)[len(own):] + 1 / masses
    assert np.allclose(parts, 1)


def test_nothing_to_learn_from(spark):
    got = score_texts(spark.createDataFrame([(1, "a b", False, "", 0)], SCHEMA), F.col("teach")).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in got] == [(3, 0, 0, 0.0)]
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("teach")).collect() == []
