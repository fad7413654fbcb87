"""Raked weights meet their targets; sampled documents follow them."""

import numpy as np
import pytest

from snapshelf.llm.mixing import describe_topics, level, mix_documents, rake
from snapshelf.llm.raking import rake_table


def test_rake_meets_all_targets():
    rng = np.random.default_rng(1)
    places = [rng.integers(0, n, 400) for n in (5, 4, 3)]
    totals, targets = rng.random(400), [np.ones(n) / n for n in (5, 4, 3)]
    scale = rake(totals, places, targets)
    for place, target in zip(places, targets, strict=True):
        assert np.allclose(np.bincount(place, totals * scale) / (totals * scale).sum(), target, atol=1e-5)


def test_sampled_shares_and_odd_rows(spark):
    rows = [(i, f"a{i} b c" if i % 3 else f"d e f{i}", None if i % 10 == 9 else f"s{i % 10 // 4}", "en" if i % 7 else "de") for i in range(20_000)]
    rows += [(None, None, None, None), (7, "", "s0", "en"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mix_documents(describe_topics(docs, ["source", "lang"]), {"source": {"s0": 0.2, "s1": 0.3, "s2": 0.1, None: 0.4}}).toPandas()
    assert len(got) == len(rows) and got.probability.between(0, 1).all()
    kept = got[got.kept]
    share = kept.groupby(kept.source.fillna("none")).tokens.sum() / kept.tokens.sum()
    assert np.allclose([share["s0"], share["s1"], share["s2"], share["none"]], [0.2, 0.3, 0.1, 0.4], atol=0.03)
    assert mix_documents(describe_topics(docs.limit(0), ["source", "lang"])).count() == 0


def test_default_targets_agree(spark):
    """A source whose own language has most of its tokens keeps its other documents too."""
    cells = [("a", "xx", 2000), ("a", "en", 200), *((f"s{i}", "en", 780) for i in range(10))]
    rows = spark.createDataFrame([(i, n, *c) for i, (*c, n) in enumerate(cells)], "doc_id long, tokens long, source string, lang string")
    got = mix_documents(rows, dimensions=("source", "lang")).collect()
    assert min(r.probability for r in got) > 0.5


def test_contradicting_targets_raise():
    places = [np.array([0, 0, 1]), np.array([0, 1, 1])]
    with pytest.raises(ValueError, match="contradict"):
        rake(np.array([20.0, 2, 78]), places, [np.array([0.1, 0.9]), np.array([0.3, 0.7])])


def test_a_stray_document_does_not_set_the_level(spark):
    rows = [(i, 1_000_000 + i, f"s{i % 3}") for i in range(300)] + [(300, 3, "stray")]
    got = mix_documents(spark.createDataFrame(rows, "doc_id long, tokens long, source string"), dimensions=("source",), keep=0.8).toPandas()
    assert np.isclose((got.tokens * got.probability).sum() / got.tokens.sum(), 0.8)
    stray = got[got.source == "stray"].iloc[0]
    assert stray.probability == 1 < stray.wanted


def test_level_keeps_the_share():
    rng = np.random.default_rng(2)
    for keep in (0.01, 0.3, 0.9, 1.0):
        totals, scale = rng.random(50) ** 4, rng.random(50) ** 3 + 1e-3
        assert np.isclose((totals * np.minimum(scale * level(totals, scale, keep), 1)).sum(), keep * totals.sum())


def test_default_mixture_evens_out_each_dimension(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(n), f"s{a}", f"l{b}") for i, (a, b, n) in enumerate((a, b, 10 ** rng.uniform(2, 6)) for a in range(6) for b in range(5))]
    got = mix_documents(spark.createDataFrame(rows, "doc_id long, tokens long, source string, lang string"), dimensions=("source", "lang")).toPandas()
    assert got.wanted.max() / got.wanted.min() > 1.02
    lifted = got.tokens ** 0.9                           # the shares that the default targets ask for
    for d in ("source", "lang"):
        share = (got.tokens * got.wanted).groupby(got[d]).sum() / (got.tokens * got.wanted).sum()
        assert np.allclose(share, lifted.groupby(got[d]).sum() / lifted.sum(), atol=1e-4)
    assert not np.allclose(got.wanted * got.tokens / lifted, (got.wanted * got.tokens / lifted).iloc[0], rtol=1e-3)     # raked, not only tempered


def test_cells_on_spark_give_the_same_weights(spark):
    """Raked as a table, as mixtures with very many cells are, and in memory."""
    rng = np.random.default_rng(5)
    rows = [(i, int(10 ** rng.uniform(0, 5)), f"s{rng.integers(9)}" if i % 11 else None, int(rng.integers(4)) if i % 7 else None) for i in range(300)]
    rows += [(900, 0, "blank", None), (901, None, "blank", 1), (None, 50, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, source string, topic int")
    wanted = {"topic": {0: 0.3, 1: 0.2, None: 0.4, 99: 0.1}}
    for targets, keep in ((None, 0.8), (None, None), (wanted, 0.5), (None, 1.0)):
        few, many = ({r.doc_id: (r.wanted, r.kept) for r in mix_documents(docs, targets, ("source", "topic"), keep=keep, in_memory=n).collect()} for n in (1000, 5))
        assert few.keys() == many.keys() and len(few) == len(rows)
        assert np.allclose([few[i][0] for i in few], [many[i][0] for i in few], rtol=1e-4)
    with pytest.raises(ValueError, match="contradict"):
        pair = spark.createDataFrame([(1, 20, "a", "x"), (2, 2, "a", "y"), (3, 78, "b", "y")], "doc_id long, tokens long, source string, lang string")
        rake_table(pair.withColumn("tokens", pair.tokens.cast("double")), {d: spark.createDataFrame(t, f"{d} string, share double") for d, t in (
            ("source", [("a", 0.1), ("b", 0.9)]), ("lang", [("x", 0.3), ("y", 0.7)]))}, sweeps=5)
