"""Quality scores of held-out documents and of odd rows, and the pipeline built on them."""

import numpy as np

import corpus_pipeline
from snapshelf.llm.quality import BUCKETS, N_STRUCTURE, RANK, QualityModel, document_quality, fit_quality, score_quality, text_features


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out").collect()
    right = lambda label: np.mean([r.predicted == label for r in got if r.quality == label])
    assert right(1) > 0.99 and right(0) > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "### $$$ !!!", i, "x") for i in range(60)]
                                 + [(None, None, None, None), (70, "", 3, "x"), (70, "", 3, "x")], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels, ["n_chars"])).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 1) for i in range(60)) and 0 <= got[None] <= 1 and 0 <= got[70] <= 1
    none = fit_quality(docs, labels.limit(0))
    assert {r.score > 0.9 for r in score_quality(docs, none).collect()} == {True} and score_quality(docs.limit(0), none).count() == 0


def test_pipeline(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root).collect()
    assert 0 < len(out) < docs.count() and len({r.doc_id for r in out}) == len(out)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, root).count() == 0


def test_one_of_similar_without_or_with_repeated_ids(spark):
    words = lambda start: " ".join(f"w{i}" for i in range(start, start + 200))
    rows = [(None, words(0)), (None, words(0) + " end"), (None, words(1000)), (1, words(1000) + " end"),
            (2, words(2000)), (2, words(3000) + " end"), (1, words(3000)), (None, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    first = sorted((r.doc_id or 0, (r.text or "").split(" ")[0]) for r in kept)
    assert first == [(0, ""), (0, "w0"), (1, "w1000"), (1, "w3000"), (2, "w2000")]


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    n = N_STRUCTURE + BUCKETS
    model = QualityModel((), np.zeros(N_STRUCTURE), np.ones(N_STRUCTURE), 0.1, rng.normal(0, 0.1, n), rng.normal(0, 0.1, (n, RANK)))
    texts = ["spam spam spam spam spam eggs", "all words differ here", "", "a a b b"]
    buckets, first, structure = text_features(texts)
    dense = model.dense(structure, np.zeros((len(texts), 0)))
    for i, got in enumerate(model.score(buckets, first, dense)):
        x = np.zeros(n)
        x[:N_STRUCTURE] = dense[i]
        words = buckets[first[i]:first[i + 1]]
        np.add.at(x, N_STRUCTURE + words, 1 / np.sqrt(max(len(words), 1)))
        used = np.flatnonzero(x)
        pairs = sum(x[a] * x[b] * (model.factors[a] @ model.factors[b]) for k, a in enumerate(used) for b in used[k + 1:])
        assert np.isclose(got, 1 / (1 + np.exp(-(0.1 + x @ model.weights + pairs))), atol=1e-4)
