"""Encoding and decoding against the library that the tokenizer files are written for."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from snapshelf.llm.tokens import BytePairEncoder, encode_texts, encoded_documents, vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_random_texts(library):
    rng = random.Random(1)
    pieces = ["the", " the", "ing", "tion", "a" * 70, "'s", "'ll", " ", "  ", "\n", "\t", "\r\n", "é", "ü", "ß", "中文", "😀", "\x1c", "\x85", "\xa0",
              " ", "1", "½", "٣", "_", "####", "\0", "​", "é", "<|endoftext|>", "<|endof", "Hello", "WORLD", "ng"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD000), rng.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(2000)]
    bpe = BytePairEncoder(vocabulary())
    for text, ids, got in zip(texts, library.encode_batch(texts, add_special_tokens=False), bpe.encode(texts), strict=True):
        assert got == b"".join(i.to_bytes(4, "little") for i in ids.ids), text
        assert bpe.decode(got) == library.decode(ids.ids, skip_special_tokens=False)


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr("snapshelf.llm.tokens.REMEMBERED", 3)
    bpe, texts = BytePairEncoder(vocabulary()), ["some words here", "other words there", "some words"]
    assert [bpe.encode([t])[0] for t in texts] == BytePairEncoder(vocabulary()).encode(texts)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "a a", "y"), (1, "", "z"), (1, "", "z")]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary(), decode=True).collect()
    assert sorted((len(r.ids), r.decoded) for r in got) == [(0, ""), (0, ""), (0, ""), (8, "a a")]


def test_documents(spark, data_dir, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    for r in encoded_documents(spark, f"{data_dir}/odd").collect():
        ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
