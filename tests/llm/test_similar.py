"""Similar documents against a comparison of all pairs."""

import random

import pytest

from snapshelf.llm.components import components
from snapshelf.llm.similar import least_matches, similar_document_classes, similar_documents


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """(class id, links) of each row, by comparing every pair."""
    sets = [grams(r[1]) for r in rows]
    top, links = list(range(len(rows))), [0] * len(rows)

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if (rows[a][1] or "") == (rows[b][1] or "") or both and both * 9 >= 4 * (len(sets[a]) + len(sets[b])):
                links[a] += 1
                links[b] += 1
                top[find(a)] = find(b)
    low = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            low[find(i)] = min(r[0], low.get(find(i), r[0]))
    return sorted(((r[0], low.get(find(i)), links[i]) for i, r in enumerate(rows)), key=str)


def test_small_rows(spark, monkeypatch):
    monkeypatch.setattr("snapshelf.llm.similar.BLOCK_TEXTS", 16)      # several blocks in the large group
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(90):                                               # near copies of one text
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(900)}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 40)))) for i in range(60)]
    rows += [(300, "a b"), (301, "a  b"), (302, "a b c"), (303, None), (304, ""), (305, " "), (306, "a b"), rows[4], (None, rows[7][1]), (None, "z")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string, root int")).count() == 0


def test_posterior_keeps_similar_pairs():
    need = least_matches(0.8, range(8, 129, 8), 1e-9)
    assert need[8] <= 1 and 60 < need[128] < 80


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 200).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(500, 400)], "a long, b long"))
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 400, 400: 400}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_documents(spark, data_dir, where):
    rows = spark.read.parquet(f"{data_dir}/{where}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, similar_document_classes(spark, f"{data_dir}/{where}").collect()), key=str) == plain(rows)
