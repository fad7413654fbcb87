"""Which tokens of two tokenizers cover the same bytes of a text.

The ends of all tokens, counted in bytes, become the keys of one dictionary per
tokenizer that hold the token's place.  Ends that both dictionaries have, in order, cut both
lists of ids into groups that cover the same bytes; inside a group, tokens are linked if
their bytes overlap.

Neither tokenizer merges anything across a space between two words, so each distinct word of
a block of texts is encoded and aligned once, and a text is put together from its words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.blocks import BLOCK, Totals, add_up, block_numbers, pack_ids, sums_between, unpack_ids, written
from snapshelf.llm.tokens import SPLIT, BytePairEncoder, vocabulary
from snapshelf.llm.words import chunks
from snapshelf.sources.tables import read_table

#: Tokenizer file of the second tokenizer, beside that of the first.
PIECES = "piece_bpe_32k.model"

_SPACE = "▁"                                        # stands for a space in the second tokenizer's pieces
_BREAK = re.compile(r"(?<=\S)(?= \S)")
_WIDE = re.compile(r"\s\s|\A\s|\s\Z")


def split_words(text: str) -> list[str]:
    """Parts of a text between single spaces; wider gaps stay inside a part."""
    return [part[1:] for part in _BREAK.split(" " + text)] if _WIDE.search(text) else text.split(" ")


def common_ends(a: Sequence[int], b: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list end up to every end that both lists have, from the end 0 on."""
    left, right = ({0: 0} | dict(zip(ends, range(1, len(ends) + 1), strict=True)) for ends in (a, b))
    shared = sorted(left.keys() & right.keys())
    return np.array([left[e] for e in shared]), np.array([right[e] for e in shared])


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens whose bytes overlap, in order, given the ends of both lists.

    Two tokens overlap in one stretch of bytes, which ends where the first of them does.
    """
    ends = np.union1d(a, b)
    return np.searchsorted(a, ends), np.searchsorted(b, ends)


class Aligner:
    """Encodes words with both tokenizers and aligns the results."""

    def __init__(self, source: str, model: bytes):
        spec = json.loads(source)
        spec["added_tokens"] = []                        # their strings are plain text here
        self.plain = BytePairEncoder(json.dumps(spec))
        merged = [self.plain.ids[a + b] for a, b in self.plain.ranks]
        if merged != sorted(merged):
            raise ValueError("only vocabularies whose ids follow the order of the merges are supported")
        ranks = {t: i for t, i in self.plain.ids.items() if len(t) == 1} | {self.plain.texts[i]: i for i in merged}
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(_SPACE in t.lstrip(_SPACE) for t in texts):
            raise ValueError("pieces that hold a space after other characters aren't supported")
        self.texts = [bytes([int(t[3:5], 16)]) if self.pieces.is_byte(i) else t.replace(_SPACE, " ").encode() for i, t in enumerate(texts)]
        self.sizes = [np.array([len(t) for t in texts]) for texts in (self.plain.texts, self.texts)]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, each after a space, by both tokenizers, and which words don't come back as they were."""
        # The faster encoder can't take long white space, so words that hold any of two or more characters go alone.
        alone = [bool(_WIDE.search(w) or _SPACE in w) for w in words]
        runs, at = [], 0
        while at < len(words):
            end = at + 1
            while not alone[at] and end < len(words) and not alone[end]:
                end += 1
            runs.append((at, end))
            at = end
        a, b, lost = [], [], np.zeros(len(words), bool)
        for at, end in runs:
            text = " ".join(words[at:end])
            left = np.frombuffer(self.plain.encode([" " + text])[0], "<u4") if alone[at] else np.array(self.fast.encode_ordinary(" " + text))
            right = self.pieces.encode(text, num_threads=1)
            if b"".join(map(self.texts.__getitem__, right)) != b" " + text.encode():
                if end - at > 1:
                    raise ValueError("the second tokenizer changes texts in a way that isn't supported")
                lost[at], left, right = True, left[:0], []
            a.append(left)
            b.append(right)
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return join(a), join(b), lost

    def describe(self, texts: Sequence[str | None]) -> tuple[dict[str, bytes], list[str]]:
        """What a block of texts needs for its counts, packed, and the digest of each text's groups."""
        known: dict[str, int] = {}
        parts = [[known.setdefault(w, len(known)) for w in split_words(t)] if t else [] for t in texts]
        a, b, lost = self.encode(list(known))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cut_a, cut_b = common_ends(ends_a.tolist(), ends_b.tolist())
        left, right = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups = [",".join(left[i:j]) + "|" + ",".join(right[k:m])
                  for i, j, k, m in zip(cut_a[:-1].tolist(), cut_a[1:].tolist(), cut_b[:-1].tolist(), cut_b[1:].tolist(), strict=True)]
        # Every word ends where tokens of both end.  All places are counted from the end 0 on.
        word_ends = np.cumsum([0, *(0 if gone else len(w.encode()) + 1 for w, gone in zip(known, lost, strict=True))])
        from_zero = lambda ends: np.concatenate(([0], ends))
        both = from_zero(np.union1d(ends_a, ends_b))
        of_a, of_b, of_group, of_link = (np.searchsorted(ends, word_ends) for ends in (from_zero(ends_a), from_zero(ends_b), from_zero(ends_a)[cut_a], both))
        shown = [";".join(groups[i:j]) for i, j in zip(of_group[:-1].tolist(), of_group[1:].tolist(), strict=True)]
        if lost.any():
            parts = [[] if lost[p].any() else p for p in parts]
        digests = [hashlib.sha256(";".join(map(shown.__getitem__, p)).encode()).hexdigest() if p else "" for p in parts]
        one, other = links(ends_a, ends_b)
        keys, link = np.unique(a[one] << 32 | b[other], return_inverse=True)
        words = np.array([w for p in parts for w in p], np.int64)
        often = np.bincount(words, minlength=len(known))
        amounts = np.bincount(link, np.repeat(often, np.diff(of_link)), len(keys))
        pack = lambda values, kind: np.ascontiguousarray(values, kind).tobytes()
        return {"keys": pack(keys, np.uint64), "amounts": pack(amounts, np.int64), "links": pack(link, np.int32), "first": pack(of_link, np.int64),
                "sizes": pack([np.diff(of_a), np.diff(of_b), np.diff(of_group)], np.int32), "words": pack(words, np.int32),
                "texts": pack(np.cumsum([0, *map(len, parts)]), np.int64)}, digests


@lru_cache(2)
def aligner(source: str, model: bytes) -> Aligner:
    """Aligner of two tokenizer files, built once per worker."""
    return Aligner(source, model)


def pieces_model(folder: str | None = None, name: str = PIECES) -> bytes:
    """Content of a file of pieces; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_PACKED = ("keys", "amounts", "links", "first", "sizes", "words", "texts")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_texts(documents: DataFrame, source: str, model: bytes) -> DataFrame:
    """Align the tokens that two tokenizers make of whole texts, each after a space.

    ``source`` is the text of a byte-level BPE file, ``model`` the content of a file of pieces.
    Returns, for each row, ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.  The count of
    a pair of ids is the number of links between them in all texts: ``count_sum`` adds up the
    counts of a text's links, and ``n_best`` says how many of them have the greatest count
    of their second id.

    Texts that are null or empty, or that a tokenizer doesn't give back as they were, have no
    tokens: all numbers are 0 and the digest is empty.  Ids may be null or repeat.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((source, model))    # of fixed size

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block_numbers()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, BLOCK):
                packed, digests = aligner(*files.value).describe(texts[part])
                row = {"block": next(number), **pack_ids(batch.column("doc_id")[part]), "digests": digests, **packed}
                yield pa.RecordBatch.from_pylist([row])

    blocks = written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "block long, ids binary, no_id binary, digests array<string>" + "".join(f", {c} binary" for c in _PACKED)), "alignment")
    totals = add_up(blocks)
    groups = totals.groups

    def greatest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(aligner(*files.value).texts), np.int64)
        for batch in batches:
            for keys, total in zip(batch.column("keys"), batch.column("totals"), strict=True):
                np.maximum.at(most, np.frombuffer(keys.as_buffer(), np.uint32)[::2], np.frombuffer(total.as_buffer(), np.int64))
        at = np.flatnonzero(most)
        yield pa.RecordBatch.from_pydict({"piece": at, "most": most[at]})

    found = totals.distinct().mapInArrow(greatest, "piece long, most long").groupBy("piece").agg(F.max("most").alias("most")).toArrow()
    most = np.zeros(aligner(source, model).pieces.get_piece_size(), np.int64)
    most[found.column("piece").to_numpy()] = found.column("most").to_numpy()
    best = spark.sparkContext.broadcast(most)                # one number for each piece

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind, row=row: np.frombuffer(row[name], kind)
                keys, link, first, words, texts = read("keys", np.uint64), read("links", np.int32), read("first", np.int64), read("words", np.int32), read("texts", np.int64)
                total = Totals.of(keys, row["parts"], groups)
                top = total == best.value[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)] if len(keys) else np.zeros(0, bool)
                per_word = [*read("sizes", np.int32).reshape(3, -1).astype(np.int64), np.diff(first),
                            sums_between(top[link].astype(np.int64), first), sums_between(total[link], first)]
                yield pa.RecordBatch.from_pydict({"doc_id": unpack_ids(row["ids"], row["no_id"]),
                                                  **{c: sums_between(v[words], texts) for c, v in zip(_COUNTS, per_word, strict=True)},
                                                  "groups_sha256": pa.array(row["digests"], pa.string())})

    return (totals.beside(blocks.select("block", "ids", "no_id", "digests", "keys", "links", "first", "sizes", "words", "texts")).drop("block")
            .mapInArrow(count, "doc_id long" + "".join(f", {c} long" for c in _COUNTS) + ", groups_sha256 string"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    return align_texts(read_table(spark, root, "documents"), vocabulary(), pieces_model())
