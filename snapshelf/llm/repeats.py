"""Remove passages that already stand earlier in the collection.

A window is ``size`` consecutive words of one document.  Every word that a
window covers whose words also start earlier -- in a document with a smaller
id, or before it in the same document -- is cut out; windows are judged on the
input, so removals do not influence each other.

Two passes keep the exact work small:

1. *Anchors.*  Each document is cut into non-overlapping reference blocks of
   half a window.  A repeated window always contains a whole block of each
   document it stands in, so only blocks whose words some other rolling window
   repeats can lie in a repeat.  Blocks and rolling windows meet by a 32-bit
   remainder of their hash; a false meeting only costs work in pass 2.
2. *Exact repeats.*  Windows that hold such blocks are compared by a long hash;
   all but the first occurrence are removed, which extends the anchors word by
   word to maximal repeats.

Hashes travel as packed arrays, one row per task and range of hashes.  Each
task first reduces its own repeats, so a passage that a third of all documents
share sends one entry per task and not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.carried import Carried
from snapshelf.llm.words import Words, chunks, mix, split_words, window_hashes, window_starts
from snapshelf.sources.tables import read_table

#: Words in a window.
WINDOW = 20
#: Windows a task gathers before it sends them, and about as many words meet in one group.
GATHER = 1 << 20

_LAST = (1 << 63) - 1
_SPOTS = "ids binary, keys binary, spots binary"


def _blocks_in(words: Words, starts: np.ndarray) -> np.ndarray:
    """Position of each window start within its text."""
    return starts - np.repeat(words.first[:-1], words.counts)[starts]


def _ranges(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Group of each hash; the hash's other bits stay independent of it."""
    return ((mix(hashes, 5) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _anchors(groups: int, size: int):
    block = (size + 1) // 2

    def pack(found: list[tuple], turn: int) -> Iterator[dict]:
        h, at, ids, keys, spots = (np.concatenate(x) for x in zip(*found, strict=True))
        group = _ranges(h, groups)
        order = np.lexsort((h, group))
        h, group = h[order], group[order]
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        entry = np.cumsum(new) - 1                       # distinct hash each window belongs to
        alone = np.bincount(entry) == 1
        place = np.full(len(h), -1)
        place[at] = np.arange(len(at))                   # blocks by window before sorting
        place = place[order]
        has = place >= 0
        sure = place[has & ~alone[entry]]                # repeated within this task already
        yield {"group": turn % groups, "hashes": b"", "asked": b"", "ids": ids[sure].tobytes(),
               "keys": keys[sure].tobytes(), "spots": spots[sure].tobytes()}
        ask = np.flatnonzero(has & alone[entry])
        distinct, of = h[new].astype(np.uint32), group[new]
        edges, asked_edges = np.searchsorted(of, np.arange(groups + 1)), np.searchsorted(group[ask], np.arange(groups + 1))
        for g in range(groups):
            lo, hi, a, b = edges[g], edges[g + 1], asked_edges[g], asked_edges[g + 1]
            if lo < hi:
                p = place[ask[a:b]]
                yield {"group": g, "hashes": distinct[lo:hi].tobytes(),
                       "asked": (entry[ask[a:b]] - lo).astype(np.uint32).tobytes(),
                       "ids": ids[p].tobytes(), "keys": keys[p].tobytes(), "spots": spots[p].tobytes()}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held, turn = [], 0, 0
        for batch in batches:
            for part in chunks(batch["text"], 1 << 20):
                w = split_words(batch["text"][part].tolist())
                starts = window_starts(w, block)
                h = window_hashes(w.hashes, block)[starts]
                spots = _blocks_in(w, starts)
                at = np.flatnonzero(spots % block == 0)
                text = w.text_of[starts[at]]
                found.append((h, at + held, batch["id"][part].to_numpy()[text],
                              batch["key"][part].to_numpy()[text], (spots[at] // block).astype(np.int32)))
                held += len(h)
                if held >= GATHER:
                    yield pd.DataFrame(pack(found, turn))
                    found, held, turn = [], 0, turn + 1
        if held:
            yield pd.DataFrame(pack(found, turn))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(x, np.uint32) for x in rows["hashes"]]
        every = np.sort(np.concatenate(hashes))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        keep = []
        for h, asked in zip(hashes, rows["asked"], strict=True):
            mine = h[np.frombuffer(asked, np.uint32)]
            if len(h):
                at = np.searchsorted(shared, mine)
                keep.append(np.append(shared, 0)[at] == mine if len(shared) else np.zeros(len(mine), bool))
            else:
                keep.append(None)                        # repeats that a task has found by itself
        return _send_back(rows, keep, groups)

    return send, meet


def _send_back(rows: pd.DataFrame, keep: Sequence[np.ndarray | None], groups: int) -> pd.DataFrame:
    """The kept spots, packed by the group that gathers their document."""
    def column(name: str, kind) -> np.ndarray:
        parts = (np.frombuffer(x, kind) for x in rows[name])
        return np.concatenate([x if k is None else x[k] for x, k in zip(parts, keep, strict=True)])

    ids, keys, spots = column("ids", np.int64), column("keys", np.int64), column("spots", np.int32)
    home = _ranges(keys.view(np.uint64), groups)
    order = np.lexsort((spots, keys, ids, home))         # documents in order compress well
    homes, edge = np.unique(home[order], return_index=True)
    return pd.DataFrame({"home": homes, **{name: [x.tobytes() for x in np.split(v[order], edge[1:])] if len(v) else []
                                           for name, v in (("ids", ids), ("keys", keys), ("spots", spots))}})


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all its spots."""
    ids, keys, spots = (np.frombuffer(b"".join(rows[c]), k) for c, k in (("ids", np.int64), ("keys", np.int64), ("spots", np.int32)))
    order = np.lexsort((spots, keys, ids))
    ids, keys, spots = ids[order], keys[order], spots[order]
    edge = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))))
    return pd.DataFrame({"id": ids[edge], "key": keys[edge], "spots": [x.tobytes() for x in np.split(spots, edge[1:])]})


def _ordered(h, ids, keys, spots):
    """Distinct occurrences by hash and then by place, and which of them come after another."""
    order = np.lexsort((spots, keys, ids, h))
    h, ids, keys, spots = h[order], ids[order], keys[order], spots[order]
    later = np.zeros(len(h), bool)
    later[1:] = h[1:] == h[:-1]
    again = np.zeros(len(h), bool)                       # a repeated row is no other occurrence
    again[1:] = later[1:] & (ids[1:] == ids[:-1]) & (keys[1:] == keys[:-1]) & (spots[1:] == spots[:-1])
    h, ids, keys, spots = h[~again], ids[~again], keys[~again], spots[~again]
    later = np.zeros(len(h), bool)
    later[1:] = h[1:] == h[:-1]
    return h, ids, keys, spots, later


def _repeats(groups: int, size: int):
    block = (size + 1) // 2

    def pack(found: list[tuple], turn: int) -> Iterator[dict]:
        h, ids, keys, spots, later = _ordered(*(np.concatenate(x) for x in zip(*found, strict=True)))
        yield {"group": turn % groups, "hashes": b"", "ids": ids[later].tobytes(),
               "keys": keys[later].tobytes(), "spots": spots[later].tobytes()}
        h, ids, keys, spots = h[~later], ids[~later], keys[~later], spots[~later]
        group = _ranges(h, groups)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        for g in range(groups):
            s = order[edges[g]:edges[g + 1]]
            if len(s):
                yield {"group": g, "hashes": h[s].tobytes(), "ids": ids[s].tobytes(),
                       "keys": keys[s].tobytes(), "spots": spots[s].tobytes()}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held, turn = [], 0, 0
        for batch in batches:
            for part in chunks(batch["text"], 1 << 20):
                frame = batch[part]
                w = split_words(frame["text"].tolist())
                marked = np.zeros(len(w.hashes) + 2 * block, bool)
                for first, end, anchors in zip(w.first[:-1], w.first[1:], frame["anchors"], strict=True):
                    if anchors is not None:
                        at = first + block * np.frombuffer(anchors, np.int32)
                        marked[at[at < end]] = True
                starts = window_starts(w, size)
                spots = _blocks_in(w, starts)
                starts, spots = (x[marked[starts + -spots % block]] for x in (starts, spots))
                text = w.text_of[starts]
                found.append((window_hashes(w.hashes, size, 1)[starts], frame["id"].to_numpy()[text],
                              frame["key"].to_numpy()[text], spots.astype(np.int32)))
                held += len(starts)
                if held >= GATHER:
                    yield pd.DataFrame(pack(found, turn))
                    found, held, turn = [], 0, turn + 1
        if held:
            yield pd.DataFrame(pack(found, turn))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        own = [len(x) > 0 for x in rows["hashes"]]
        mine = rows[own]
        read = lambda name, kind: np.frombuffer(b"".join(mine[name]), kind)
        _, ids, keys, spots, later = _ordered(read("hashes", np.uint64), read("ids", np.int64),
                                              read("keys", np.int64), read("spots", np.int32))
        found = pd.DataFrame({"ids": [ids[later].tobytes()], "keys": [keys[later].tobytes()],
                              "spots": [spots[later].tobytes()]})
        rows = pd.concat([rows[~np.array(own, bool)][["ids", "keys", "spots"]], found])
        return _send_back(rows, [None] * len(rows), groups)

    return send, meet


def _cut(size: int, carried: Sequence[str]):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"], 1 << 20):
                frame = batch[part]
                w = split_words(frame["text"].tolist())
                texts, removed = frame["text"].tolist(), np.zeros(len(frame), np.int64)
                for i, (windows, whole) in enumerate(zip(frame["windows"], frame["copy"], strict=True)):
                    first, end = w.first[i], w.first[i + 1]
                    gone = np.zeros(end - first, bool)
                    if whole:
                        gone[:] = end - first >= size
                    elif windows is not None:
                        change = np.zeros(end - first + 1, np.int64)
                        at = np.unique(np.frombuffer(windows, np.int32))
                        change[at] += 1
                        change[at + size] -= 1
                        gone = np.cumsum(change[:-1]) > 0
                    if gone.any():
                        removed[i] = gone.sum()
                        data, kept, at = w.data[w.offsets[i]:w.offsets[i + 1] - 1], [], 0
                        edge = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                        for a, b in zip(edge[0::2], edge[1::2], strict=True):
                            kept.append(data[at:w.starts[first + a] - w.offsets[i]].tobytes())
                            at = w.starts[first + b] - w.offsets[i] if b < len(gone) else len(data)
                        texts[i] = b"".join([*kept, data[at:].tobytes()]).decode("utf-8", "surrogatepass")
                yield pd.DataFrame({"text": texts, "n_words": w.counts,
                                    "n_removed": removed, **{c: frame[c] for c in carried}})
    return cut


def remove_repeats(documents: DataFrame, size: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """Cut repeated windows of ``size`` words out of whole texts.

    Returns, for each row of ``documents``, ``doc_id``, ``text`` (what is left,
    with its own white space), ``n_words``, ``n_removed`` and the ``carry``
    columns.  A null text has no words and stays null; a null id counts as the
    largest.  Rows that repeat an id and its text are one document and share
    its result; different texts of one id are ordered by a hash of the text.
    """
    spark = documents.sparkSession
    kept = Carried(documents, ["doc_id", *carry])
    docs = documents.select(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), F.xxhash64("text").alias("key"), "text", *kept.inside)
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(8, chars // (8 * GATHER))               # words are about eight characters
    place = "id long, key long, spots binary"

    # Later copies of a whole text are known without looking at their windows.
    digests = docs.filter("text IS NOT NULL").select("id", "key", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = (digests.join(first, "digest").filter("struct(id, key) > first")
              .select("id", "key", F.lit(True).alias("copy")).distinct())

    send, meet = _anchors(groups, size)
    anchors = (docs.select("id", "key", "text")
               .mapInPandas(send, f"group int, hashes binary, asked binary, {_SPOTS}")
               .groupBy("group").applyInPandas(meet, f"home int, {_SPOTS}")
               .groupBy("home").applyInPandas(_by_document, place).withColumnRenamed("spots", "anchors"))

    send, meet = _repeats(groups, size)
    marked = docs.join(copies, ["id", "key"], "left").join(anchors, ["id", "key"], "left")
    # All columns of docs go along here, so that Spark moves the texts once for this join and the last.
    windows = (marked.filter("copy IS NULL AND anchors IS NOT NULL")
               .mapInPandas(send, f"group int, hashes binary, {_SPOTS}")
               .groupBy("group").applyInPandas(meet, f"home int, {_SPOTS}")
               .groupBy("home").applyInPandas(_by_document, place).withColumnRenamed("spots", "windows"))

    out = docs.join(copies, ["id", "key"], "left").join(windows, ["id", "key"], "left")
    cut = out.mapInPandas(_cut(size, kept.names), f"text string, n_words long, n_removed long, {kept.kinds}")
    return cut.select(kept.back[0], "text", "n_words", "n_removed", *kept.back[1:])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many stood in earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
