"""Tables split by key, of which an update writes only the parts that it touches.

    <root>/rows/<step>-<id>/_part=<n>/     rows of one part, as one step left them
    <root>/heads/<step>/                   the folders that make up the table after a step

A step writes its parts to a new folder and then its head, whose finished write is the
commit: readers take the newest finished head, so they never see half an update.  A step
that is run again starts from the head before it and replaces its own.  We assume one
writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.sources import files

PART = "_part"
#: Part of the rows that are closed for good: later steps add to it and never read it.
CLOSED = -1


class KeyedTable:
    """A table under ``root`` in ``parts`` parts by the hash of ``keys``.

    Rows for which ``closed`` holds go to a part of their own that only grows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], parts: int = 64,
                 closed: Column | None = None):
        self.spark, self.root, self.schema, self.keys, self.parts, self.closed = spark, root, schema, list(keys), parts, closed

    def part(self) -> Column:
        """The part of a row, by its key."""
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(self.parts)).cast("int")

    def last_step(self, before: int | None = None) -> int | None:
        """The newest finished step, or the newest before ``before``."""
        steps = (int(d) for d in reversed(files.list_dirs(self.spark, f"{self.root}/heads")) if d.isdigit())
        return next((s for s in steps if (before is None or s < before)
                     and files.exists(self.spark, f"{self.root}/heads/{s:012d}/_SUCCESS")), None)

    def _head(self, before: int | None = None) -> list[tuple[int, str]]:
        step = self.last_step(before)
        if step is None:
            return []
        return [tuple(r) for r in self.spark.read.schema("part int, folder string").parquet(f"{self.root}/heads/{step:012d}").collect()]

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.part()).distinct().collect()]

    def within(self, rows: DataFrame, parts: Sequence[int]) -> DataFrame:
        """Those of ``rows`` whose keys belong to ``parts``."""
        return rows.filter(self.part().isin(list(parts)))

    def read(self, parts: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some parts, as of the newest step (before ``before``)."""
        folders = [f for p, f in self._head(before) if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: Sequence[int], step: int, gathered: DataFrame | None = None) -> None:
        """Make ``rows`` the whole content of ``parts``, and add the closed ones to theirs.

        ``gathered`` are more such rows, which few tasks have of each part: they are written without a shuffle.
        """
        folder = f"{self.root}/rows/{step:012d}-{uuid.uuid4().hex[:8]}"
        part = self.part() if self.closed is None else F.when(self.closed, CLOSED).otherwise(self.part())
        columns = [*[F.col(f"`{c}`") for c in self.schema.names], part.alias(PART)]
        out = rows.select(*columns).hint("rebalance", PART)
        if gathered is not None:
            out = out.unionByName(gathered.select(*columns))
        out.write.partitionBy(PART).parquet(folder)
        new = [(int(d.split("=")[1]), f"{folder}/{d}") for d in files.list_dirs(self.spark, folder) if d.startswith(PART)]
        head = [h for h in self._head(step) if h[0] not in parts] + new
        self.spark.createDataFrame(head, "part int, folder string").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/heads/{step:012d}")

    def upsert(self, updates: DataFrame, step: int) -> None:
        """Replace the rows whose keys ``updates`` has, and add its other rows."""
        parts = self.parts_of(updates)
        kept = self.read(parts, before=step).join(updates.select(*self.keys), self.keys, "left_anti")
        self.replace(kept.unionByName(updates), parts, step)
