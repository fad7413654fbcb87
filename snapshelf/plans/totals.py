"""Totals over the newest versions of all objects of a store, kept current from sync to sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.operators.versions import latest_versions
from snapshelf.plans.keyed import KeyedTable
from snapshelf.plans.store import SnapshotStore
from snapshelf.sources.schemas import OBJECT_KEY


class StoreTotals:
    """Per value of the column ``by``: objects and rows that hold it, the sum of ``amount`` and the latest ``time``.

    What each object contributes is a table of its own under ``root``.  After a sync only the objects
    with a new version are read again; the totals are then added up from the contributions.
    ``rows`` gives the columns of the stored rows.
    """

    def __init__(self, store: SnapshotStore, root: str, rows: T.StructType, by: str, amount: str, time: str, parts: int = 64):
        self.store, self.by, self.amount, self.time = store, by, amount, time
        value = T.StructField(by, rows[by].dataType)
        sums = [T.StructField("row_count", T.LongType()), T.StructField(f"total_{amount}", T.LongType()), T.StructField(f"last_{time}", rows[time].dataType)]
        key = [*[T.StructField(k, T.StringType()) for k in OBJECT_KEY], T.StructField("table_version", T.IntegerType())]
        self._parts = KeyedTable(store.spark, f"{root}/contributions", T.StructType([*key, value, *sums]), OBJECT_KEY, parts)
        self._totals = KeyedTable(store.spark, f"{root}/totals", T.StructType([value, T.StructField("objects", T.LongType()), *sums]), [by], parts)

    def read(self) -> DataFrame:
        """The totals as of the last finished refresh."""
        return self._totals.read()

    def refresh(self) -> int:
        """Bring the totals up to the store's newest run; returns how many objects were read.

        Readers see the old totals or the new ones.  A stopped refresh can be repeated, and without new versions nothing is done.
        """
        step = (self._totals.last_step() or 0) + 1
        known = self._parts.read(before=step).select(*OBJECT_KEY, F.col("table_version").alias("curr_table_version")).distinct()
        new = (latest_versions(self.store.version_log()).join(known, [*OBJECT_KEY, "curr_table_version"], "left_anti")
               .select(*OBJECT_KEY, "curr_schema_name", "curr_table_version").collect())
        if not new:
            return 0
        named = self.store.spark.createDataFrame([(r[0], r[1], r[3]) for r in new], "object_schema string, object_name string, table_version int")
        # A row without a count marks the version as read, also where it holds no rows.
        fresh = named.select(*[F.col(f.name) if f.name in named.columns else F.lit(0 if f.name == "row_count" else None).cast(f.dataType).alias(f.name)
                               for f in self._parts.schema.fields])
        rows = self.store.read_versions([tuple(r) for r in new])
        if rows is not None:
            fresh = fresh.unionByName(rows.groupBy(*OBJECT_KEY, "table_version", self.by).agg(*self._sums(F.count(F.lit(1)), self.amount, self.time)))
        parts = self._parts.parts_of(named)
        kept = self._parts.read(parts, step).join(named.select(*OBJECT_KEY), OBJECT_KEY, "left_anti")
        self._parts.replace(kept.unionByName(fresh), parts, step)
        held = self._parts.read().filter("row_count > 0")         # one row per object and value
        totals = held.groupBy(self.by).agg(F.count(F.lit(1)).alias("objects"), *self._sums(F.sum("row_count"), f"total_{self.amount}", f"last_{self.time}"))
        self._totals.replace(totals, range(self._totals.parts), step)
        return len(new)

    def _sums(self, count: F.Column, amount: str, time: str) -> list[F.Column]:
        return [count.alias("row_count"), F.sum(amount).cast("long").alias(f"total_{self.amount}"), F.max(time).alias(f"last_{self.time}")]
