"""Aligned tokens equal those found by walking through both encodings."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from snapshelf.llm.alignment import align_texts, aligner, common_ends, links, pieces_model, split_words
from snapshelf.llm.tokens import vocabulary

SCHEMA = "doc_id long, text string, block string, n_a int"


def expected(texts):
    """Per text: counts and digest, by comparing the ends of the tokens one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    sizes = aligner(vocabulary(), pieces_model())
    found, counts = [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or b"".join(sizes.texts[i] for i in b).decode() != " " + text:
            found.append(None)
            continue
        i = j = 0
        end_a, end_b = len(sizes.plain.texts[a[0]]), len(sizes.texts[b[0]])
        pairs, groups, left, right = [], [], [a[0]], [b[0]]
        while True:
            pairs.append((a[i], b[j]))
            done_a, done_b = end_a <= end_b, end_b <= end_a
            if done_a and done_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
            i, j = i + done_a, j + done_b
            if i == len(a):
                break
            if done_a:
                end_a += len(sizes.plain.texts[a[i]])
                left.append(a[i])
            if done_b:
                end_b += len(sizes.texts[b[j]])
                right.append(b[j])
        counts.update(pairs)
        found.append((len(a), len(b), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(counts[p] == most[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4]) for f in found]


def test_matches_a_walk_through_both_encodings(spark):
    # Made-up texts: wide gaps, control characters, strings of special tokens, several scripts, a stand-in for a space.
    texts = ["The quick brown fox, isn't it?", "the quick  brown\n\nfox ", " lead", " ", "", None, "a▁b c", "<|endoftext|> <s> </s>",
             "日本語 текст é́ \x00\x01 x", "\n " * 3000 + "x", "wörter " * 20_000, "a" * 50_000, "The quick brown fox, isn't it?"]
    rows = [(None if i == 1 else (1 << 60) + i, t, "extra", 5) for i, t in enumerate(texts)]
    got = align_texts(spark.createDataFrame(rows, SCHEMA), vocabulary(), pieces_model()).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected(texts), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert align_texts(spark.createDataFrame([], SCHEMA), vocabulary(), pieces_model()).collect() == []


def test_ends_and_links():
    left, right = common_ends([2, 5, 6], [3, 5, 6])
    assert left.tolist() == [0, 2, 3] and right.tolist() == [0, 2, 3]
    a, b = links(np.array([2, 5, 6]), np.array([3, 5, 6]))
    assert list(zip(a.tolist(), b.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2)]


def test_parts_join_to_the_text():
    for text in ["a b", " a", "a  b c", "a\n b c ", "x  y z"]:
        assert " ".join(split_words(text)) == text
