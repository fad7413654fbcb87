"""Repeated passages against a plain dictionary of all windows."""

import hashlib
import random
import re

import pytest

from snapshelf.llm.repeats import remove_repeats, repeated_passages


def plain(rows, size):
    """doc_id -> (words, removed, kept words) by looking up every window."""
    seen, out = {}, {}
    docs = sorted({(r[0] if r[0] is not None else 1 << 63, r[1] or "") for r in rows})
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in seen:
                gone.update(range(at, at + size))
            seen[tuple(words[at:at + size])] = True
        out[i] = len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]
    return out


@pytest.mark.parametrize("size", [4, 5, 20])
def test_small_rows(spark, size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(400)] + ["é x", "　"]
    texts = [[rng.choice(words) for _ in range(rng.choice([0, 3, size, 90]))] for _ in range(60)]
    for _ in range(80):                                   # copy passages about
        a, b = rng.choice(texts), rng.choice(texts)
        at = rng.randrange(len(a) + 1)
        b[rng.randrange(len(b) + 1):0] = a[at:at + rng.randrange(3 * size)]
    texts += [["a"] * 50, texts[5], texts[7]]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]
    rows += [(100, None), (101, ""), (102, " \n"), (None, rows[9][1]), rows[3]]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size).collect()
    want = plain(rows, size)
    assert len(got) == len(rows)
    for r in got:
        n, gone, kept = want[r.doc_id if r.doc_id is not None else 1 << 63]
        assert (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == (n, gone, kept)


def test_carried_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 2.5)], "doc_id long, text string, copy string, `n_words.x` double")
    assert remove_repeats(docs, 2, ["copy"]).first().copy == "x"
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_documents(spark, data_dir, where):
    docs = spark.read.parquet(f"{data_dir}/{where}/documents.parquet").select("doc_id", "text").collect()
    want = plain(docs, 20)
    for r in repeated_passages(spark, f"{data_dir}/{where}").collect():
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest())
