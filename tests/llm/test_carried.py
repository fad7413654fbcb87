"""Ids and carried columns come back as they went in, also beside nulls."""

from snapshelf.llm.codes import sign_codes
from snapshelf.llm.mixing import describe_topics
from snapshelf.llm.repeats import remove_repeats
from snapshelf.llm.tokens import encode_texts, vocabulary
from snapshelf.llm.toxicity import score_toxicity

LARGE = (1 << 60) + 1


def test_large_ids_beside_a_row_without_one(spark):
    docs = spark.createDataFrame([(LARGE, "some words", LARGE, "x"), (None, "more words", None, "y")], "doc_id long, text string, `a.b` long, ids string")
    want = {(LARGE, LARGE), (None, None)}
    carry = ["a.b", "ids"]
    for out in (encode_texts(docs, vocabulary(), carry=carry), remove_repeats(docs, carry=carry), describe_topics(docs, carry)):
        assert {(r["doc_id"], r["a.b"]) for r in out.collect()} == want
    labels = spark.createDataFrame([(LARGE, 1)], "doc_id long, toxic int")
    assert {r["doc_id"] for r in score_toxicity(docs, labels).collect()} == {LARGE, None}
    vectors = spark.createDataFrame([(LARGE, [1.0] * 16), (None, None)], "vec_id long, v array<double>")
    assert {r["id"] for r in sign_codes(vectors, "vec_id", "v").collect()} == {LARGE, None}
