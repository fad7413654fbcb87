"""The token ledger against a recount, with repeated and interrupted batches."""

import os

from snapshelf.llm.ledger import TokenLedger, count_tokens, deleted, inserted, revised
from snapshelf.llm.tokens import encode_texts, vocabulary

ROW = "source string, lang string, version string, tokens long"


def test_batches(spark, work_dir):
    ledger = TokenLedger(spark, f"{work_dir}/ledger")
    frame = lambda rows: spark.createDataFrame(rows, ROW)
    assert ledger.totals().count() == 0
    first, later = frame([("a", "en", "1", 5), ("a", "en", "1", 7), (None, None, "1", None)]), frame([("a", "en", "2", 6)])
    assert ledger.commit("first", inserted(first)) and not ledger.commit("first", inserted(first))
    os.makedirs(f"{work_dir}/ledger/second/unfinished")            # an attempt that never completed
    assert ledger.commit("second", revised(frame([("a", "en", "1", 5)]), later))
    assert sorted(map(tuple, ledger.totals().collect()), key=str) == sorted([("a", "en", "1", 1, 7), ("a", "en", "2", 1, 6), (None, None, "1", 1, 0)], key=str)
    assert ledger.commit("third", deleted(first.limit(0))) and ledger.commit("fourth", deleted(frame([("a", "en", "1", 7), (None, None, "1", 0)])))
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "2", 1, 6)]


def test_counts_are_those_of_the_ids(spark):
    texts = ["one text<|endoftext|>another\u00a0one", "<|endoftext|>", " a\tb\n c ", "", None]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r for r in count_tokens(docs, vocabulary()).collect()}
    assert {i: r.tokens for i, r in got.items()} == {r.doc_id: len(r.ids) // 4 for r in encode_texts(docs, vocabulary()).collect()}
    assert got[1].tokens == 1 and got[4].tokens == 0 and got[0].source == "s"
    assert [got[i].words for i in range(5)] == [len((t or "").encode().split()) for t in texts]
