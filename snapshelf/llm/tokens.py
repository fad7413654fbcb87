"""Byte-level BPE encoding and decoding of whole texts.

The distinct words of a chunk of texts are visited in sorted order, which is the
depth-first order of their trie: only what a word adds to its predecessor is
new.  Each prefix keeps the last token of its encoding.  That token is the one
vocabulary entry that ends the prefix and stands beside the last token of
what is before it, so a word's encoding is read back from its last tokens, and
the work for a shared prefix is done once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.carried import Carried
from snapshelf.llm.words import chunks
from snapshelf.sources.tables import read_table

#: Tokenizer file that the jobs read from the folder of tokenizers.
VOCABULARY = "byte_bpe_50k.json"
#: Words, and pairs of tokens, that a worker remembers before it starts afresh.
REMEMBERED = 1 << 18

#: How byte-level BPE splits a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[str, int]:
    """Printable stand-in of each byte in a vocabulary file: itself, or the next free character from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes as the file of a byte-level BPE tokenizer says."""

    def __init__(self, source: str):
        spec = json.loads(source)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        symbols = _byte_symbols()
        read = lambda token: bytes(symbols[c] for c in token)
        self.ids = {read(token): i for token, i in spec["model"]["vocab"].items() if all(c in symbols for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(read(a), read(b)): i for i, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        self.added = {}
        for token in spec["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"added token {token['content']!r} is matched in a way that isn't supported")
            self.added[token["content"]] = token["id"]
        self.texts = [b""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.texts[i] = token
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.stands: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a short text by applying the merges in their order."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _beside(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave both tokens whole when one follows the other."""
        found = self.stands.get((left, right))
        if found is None:
            if len(self.stands) >= REMEMBERED:
                self.stands.clear()
            found = self.stands[left, right] = self.merged(left + right) == [left, right]
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words along their trie and remember the results."""
        before, last = b"", []                           # last[i]: last token of the first i + 1 bytes
        for text, word in sorted((w.encode(), w) for w in words):
            shared = os.path.commonprefix([before, text])
            del last[len(shared):]
            for end in range(len(shared) + 1, len(text) + 1):
                for size in range(min(end, self.longest), 0, -1):
                    token = text[end - size:end]
                    if token in self.ids and (size == end or self._beside(last[end - size - 1], token)):
                        last.append(token)
                        break
            tokens, end = [], len(text)
            while end:
                tokens.append(self.ids[last[end - 1]])
                end -= len(last[end - 1])
            self.words[word] = np.array(tokens[::-1], "<u4").tobytes()
            before = text

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            words = []
            for i, part in enumerate(parts):             # every second part is an added token
                words += [part] if i % 2 else self.split.findall(part)
            split.append(words)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words.update((t, np.array([i], "<u4").tobytes()) for t, i in self.added.items())
        self.learn(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(2)
def encoder(source: str) -> BytePairEncoder:
    """Encoder of a tokenizer file's text, built once per worker."""
    return BytePairEncoder(source)


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Text of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(documents: DataFrame, source: str, decode: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Encode whole texts with the tokenizer file whose text is ``source``.

    Returns, for each row, ``doc_id``, ``ids`` (little-endian unsigned 32-bit
    integers) and, if asked for, ``decoded``: the text that the ids stand for, then the
    ``carry`` columns, without those that are named like one of these.  A null text is encoded like an empty one.
    """
    own = ["ids"] + ["decoded"] * decode
    kept = Carried(documents, ["doc_id", *(c for c in carry if c not in ("doc_id", *own))])
    names = kept.names
    shared = documents.sparkSession.sparkContext.broadcast(source)    # one file, of fixed size

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(shared.value)
        for batch in batches:
            for part in chunks(batch["text"], 1 << 20):
                ids = bpe.encode([t or "" for t in batch["text"][part]])
                out = pd.DataFrame({"ids": ids}, index=batch.index[part])
                if decode:
                    out["decoded"] = [bpe.decode(i) for i in ids]
                yield out.assign(**{c: batch[c][part] for c in names})

    coded = documents.select("text", *kept.inside).mapInPandas(encode, "ids binary, " + "decoded string, " * decode + kept.kinds)
    return coded.select(kept.back[0], *own, *kept.back[1:])


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the decoded text."""
    coded = encode_texts(read_table(spark, root, "documents"), vocabulary(), decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
