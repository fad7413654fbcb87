"""Nearest examples against brute force, and scores of held-out documents.  The word "grumbol" is made up for the tests."""

import numpy as np
import pytest

from snapshelf.llm import toxicity
from snapshelf.llm.toxicity import ExampleIndex, document_toxicity, pack_counts, score_toxicity, unpack_counts


def test_index_is_exact():
    rng = np.random.default_rng(4)
    make = lambda: (t := np.sort(rng.choice(40, rng.integers(0, 7), False)), rng.integers(1, 5, len(t)).astype(float))
    vectors, idf = [make() for _ in range(700)], rng.random(40) + 0.5
    index = ExampleIndex(np.arange(700), rng.integers(0, 2, 700), vectors, idf)
    full = np.zeros((700, 40))
    for i, (t, n) in enumerate(vectors):
        full[i, t] = index.weigh(t, n)
    for _ in range(200):
        t, n = make()
        cosine = full[:, t] @ index.weigh(t, n) if len(t) else np.zeros(700)
        want = [i for i in np.lexsort((np.arange(700), -cosine.round(12)))[:9] if cosine[i] > 0]
        best, near = index.nearest(t, n, 9)
        assert index.ids[best].tolist() == want and np.allclose(near, cosine[want])


def test_rare_terms_are_exact_too():
    rng = np.random.default_rng(5)
    vectors = [(t := np.sort(rng.choice(300, 20, False)), rng.integers(1, 5, len(t))) for _ in range(400)]
    given = np.arange(400), rng.integers(0, 2, 400), vectors, rng.random(300) + 0.5
    narrow, wide = ExampleIndex(*given, wide=30), ExampleIndex(*given, wide=300)
    for (a, x), (b, y) in zip(narrow.nearest_of(vectors, 9), wide.nearest_of(vectors, 9), strict=True):
        assert a.tolist() == b.tolist() and np.allclose(x, y)


def test_frequent_light_terms_are_bounded(monkeypatch):
    """Texts share many light words and few heavy ones: few examples need all their terms compared, and the nearest are exact."""
    rng = np.random.default_rng(6)
    make = lambda: (t := np.sort(np.append(rng.choice(200, 80, False), 200 + rng.choice(300, 6, False))), rng.integers(1, 4, len(t)))
    vectors, idf = [make() for _ in range(3000)], np.append(np.full(200, 0.05), np.full(300, 5.0))
    index, compared = ExampleIndex(np.arange(3000), rng.integers(0, 2, 3000), vectors, idf, wide=200), []
    cosines = index._cosines
    monkeypatch.setattr(index, "_cosines", lambda examples, *more: compared.append(len(examples)) or cosines(examples, *more))
    full = np.zeros((3000, 500))
    for i, (t, n) in enumerate(vectors):
        full[i, t] = index.weigh(t, n)
    texts = [make() for _ in range(50)]
    for (t, n), (best, near) in zip(texts, index.nearest_of(texts, 9), strict=True):
        cosine = full[:, t] @ index.weigh(t, n)
        assert best.tolist() == np.lexsort((np.arange(3000), -cosine.round(12)))[:9].tolist() and np.allclose(near, cosine[best])
    assert np.mean(compared) < 100


@pytest.mark.parametrize("many", [0, 10**6])
def test_both_ways_to_compare_agree(monkeypatch, many):
    rng = np.random.default_rng(7)
    vectors = [(t := np.sort(rng.choice(300, 20, False)), rng.integers(1, 5, len(t))) for _ in range(400)]
    given = np.arange(400), rng.integers(0, 2, 400), vectors, rng.random(300) + 0.5
    want = ExampleIndex(*given, wide=0).nearest_of(vectors, 9)
    monkeypatch.setattr(toxicity, "MANY", many)
    for (a, x), (b, y) in zip(ExampleIndex(*given, wide=200).nearest_of(vectors, 9), want, strict=True):
        assert a.tolist() == b.tolist() and np.allclose(x, y)


def test_all_words_count(spark):
    """Toxic texts are told by words that clean ones use too, and one bad word does not outweigh a long clean text."""
    def text(i):
        first, second = (("red", "blue") if i % 2 else ("green", "gold")) if i % 4 < 2 else (("red", "gold") if i % 2 else ("green", "blue"))
        return f"{first} {second}"
    rows = [(i, text(i) + " grumbol" * (i % 8 == 0)) for i in range(400)]
    calm = [" ".join(f"tree{(i * 7 + j) % 90}" for j in range(40)) for i in range(100)]
    rows += [(500 + i, text) for i, text in enumerate(calm)]
    rows += [(1000, "red blue"), (1001, "green blue"), (1002, " ".join(calm[:9]) + " grumbol"), (1003, "grumbol")]
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)] + [(500 + i, 0) for i in range(100)], "doc_id long, toxic int")
    by = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert by[1000] > 0.7 and by[1001] < 0.3 and by[1002] < 0.7 < by[1003]


def test_scores_and_odd_rows(spark):
    rows = [(i, f"w{i} plain words of text {i % 7}" + " you grumbol" * (i % 4 == 0), "x") for i in range(200)]
    rows += [(900, "Grumbols!", "x"), (901, None, "x"), (902, "", "x"), (None, "a grumbol", "x"), (900, "Grumbols!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None), (None, 1), (901, 0)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    for r, (i, text, _) in zip(sorted(got, key=str), sorted(rows, key=lambda r: str(r)), strict=False):
        assert 0 <= r.score <= 1
    by = {r.doc_id: r for r in got}
    assert by[900].score > 0.7 and by[900].evidence and by[None].score > 0.7 and by[901].score == by[902].score < 0.3
    assert all((by[i].score > 0.7) == (i % 4 == 0) for i in range(200))
    assert score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_equal_texts_score_alike(spark):
    rows = [(i, "plain words" if i % 2 else f"grumbol {i % 5}") for i in range(40)] + [(99, "grumbol 0")]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, toxic int")
    by = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert by[0] == by[10] == by[99]


def test_held_out_documents(spark, data_dir):
    got = document_toxicity(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").filter("held_out").collect()
    right = lambda label: np.mean([r.predicted == label for r in got if r.toxic == label])
    assert right(1) > 0.8 and right(0) > 0.98


@pytest.mark.parametrize("counts,size", [([1, 255], 1), ([1, 256], 2), ([70_000], 4), ([], 0)])
def test_counts_take_few_bytes(counts, size):
    packed = pack_counts(np.array(counts, np.int64))
    assert len(packed) == size * len(counts) and unpack_counts(memoryview(packed), len(counts)).tolist() == counts
