"""Corpus-wide totals of keys, without a row for each key.

A block is a row that describes many texts and lists each key that they use once,
with an amount.  The keys of all blocks are dealt by hash into groups of bounded
size, added up there, and sent back to the blocks that hold them, always as packed
arrays.  No task sees more than its own group, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.llm.words import mix
from snapshelf.plans.store import new_work_dir

#: Characters of text in a block, unless one text is longer.
BLOCK = 4 << 20
#: Keys that are added up in one group.
TOGETHER = 1 << 20


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the shared folder, in row groups small enough to split packed rows over tasks."""
    path = new_work_dir(frame.sparkSession, name)
    (frame.write.option("compression", "zstd").option("parquet.block.size", 16 << 20)
     .option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 4).parquet(path))
    return frame.sparkSession.read.parquet(path)


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks that a task makes, which no other task uses."""
    return iter(range(TaskContext.get().partitionId() << 32, 1 << 62))


def pack_ids(ids: pa.Array) -> dict[str, bytes]:
    """Integer ids and which of them are null."""
    return {"ids": ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
            "no_id": ids.is_null().to_numpy(zero_copy_only=False).tobytes()}


def unpack_ids(ids: bytes, no_id: bytes) -> pa.Array:
    return pa.array(np.frombuffer(ids, np.int64), pa.int64(), mask=np.frombuffer(no_id, bool))


def sums_between(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each stretch of ``values``; ``first`` holds where they start, and the end."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def _dealt(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by group, the groups that occur, and where each starts."""
    group = ((mix(keys, 5) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    return order, *np.unique(group[order], return_index=True)


@dataclass
class Totals:
    """Totals of all keys, by group."""

    groups: int
    rows: DataFrame

    def distinct(self) -> DataFrame:
        """Packed ``keys``, each in one row only, with their ``totals``."""
        return self.rows.filter("block < 0").select("keys", "totals")

    def beside(self, blocks: DataFrame) -> DataFrame:
        """``blocks`` with the column ``parts``, which :meth:`of` reads."""
        parts = (self.rows.filter("block >= 0").groupBy("block")
                 .agg(F.sort_array(F.collect_list(F.struct("group", "totals")))["totals"].alias("parts")))
        return blocks.join(parts, "block", "left")

    @staticmethod
    def of(keys: np.ndarray, parts: list[bytes] | None, groups: int) -> np.ndarray:
        """Total of each key of a block."""
        totals = np.zeros(len(keys), np.int64)
        totals[_dealt(keys, groups)[0]] = np.frombuffer(b"".join(parts if parts is not None else []), np.int64)
        return totals


def add_up(blocks: DataFrame) -> Totals:
    """Totals over all ``blocks``: ``block`` (a number of its own), ``keys`` (distinct, packed as uint64) and ``amounts`` (int64)."""
    groups = (blocks.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // (8 * TOGETHER) + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, keys, amounts in zip(batch["block"], batch["keys"], batch["amounts"], strict=True):
                keys, amounts = np.frombuffer(keys, np.uint64), np.frombuffer(amounts, np.int64)
                if len(keys):
                    order, group, first = _dealt(keys, groups)
                    cut = lambda v, order=order, first=first: [x.tobytes() for x in np.split(v[order], first[1:])]
                    yield pd.DataFrame({"group": group, "block": block, "keys": cut(keys), "amounts": cut(amounts)})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sums = np.add.reduceat(np.frombuffer(b"".join(rows["amounts"]), np.int64)[order], first)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
        back = np.split(totals, np.cumsum(rows["keys"].map(len).to_numpy() // 8)[:-1])
        return pd.DataFrame({"group": rows["group"].iloc[0], "block": [-1, *rows["block"]],
                             "keys": [keys[first].tobytes(), *[b""] * len(rows)], "totals": [x.tobytes() for x in (sums, *back)]})

    dealt = blocks.select("block", "keys", "amounts").mapInPandas(deal, "group long, block long, keys binary, amounts binary")
    return Totals(groups, written(dealt.groupBy("group").applyInPandas(meet, "group long, block long, keys binary, totals binary"), "totals"))
