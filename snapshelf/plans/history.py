"""A history table of a store's rows, extended version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.operators.history import SPAN, VERSION, follow_versions
from snapshelf.plans.keyed import KeyedTable
from snapshelf.sources.schemas import OBJECT_KEY

_VERSIONS = T.StructType([T.StructField("object_schema", T.StringType()), T.StructField("object_name", T.StringType()),
                          T.StructField(VERSION, T.IntegerType())])


class RowHistory:
    """History of the rows of many objects under ``root``.  ``payload`` holds their columns without the object's key.

    Rows that are still valid are kept by object, so a new version reads and writes only these rows of
    the objects near it.  Spans that have ended are never touched again.
    """

    def __init__(self, spark: SparkSession, root: str, payload: T.StructType, parts: int = 64):
        if clash := {VERSION, *SPAN, *OBJECT_KEY} & set(payload.names):
            raise ValueError(f"the rows have columns of the history itself: {', '.join(sorted(clash))}")
        key = [T.StructField(k, T.StringType()) for k in OBJECT_KEY]
        spans = [T.StructField("valid_from", T.IntegerType()), T.StructField("valid_to", T.IntegerType()), T.StructField("copies", T.LongType())]
        self.spark = spark
        self.table = KeyedTable(spark, f"{root}/rows", T.StructType([*key, *payload.fields, *spans]), OBJECT_KEY, parts, F.col("valid_to").isNotNull())
        self.known = KeyedTable(spark, f"{root}/versions", _VERSIONS, OBJECT_KEY, parts)

    def read(self) -> DataFrame:
        """One row per object, content and span of versions, with its number of copies."""
        return self.table.read()

    def versions(self) -> DataFrame:
        """The newest version of each object that the history holds."""
        return self.known.read()

    def add(self, rows: DataFrame, versions: DataFrame) -> int:
        """Add one new version of some objects; returns how many were new.

        ``versions`` names each object with its ``table_version``, and ``rows`` has the rows of these
        objects in it: none for an empty version.  Versions that are not newer than what the history
        holds are left out, so adding one again changes nothing.
        """
        have = self.versions().withColumnRenamed(VERSION, "_have")
        fresh = (versions.groupBy(*OBJECT_KEY).agg(F.max(VERSION).cast("int").alias(VERSION)).join(have, OBJECT_KEY, "left")
                 .filter(F.col("_have").isNull() | (F.col(VERSION) > F.col("_have"))).drop("_have").toArrow())
        if not fresh.num_rows:
            return 0
        named = F.broadcast(self.spark.createDataFrame(fresh))       # one row per object; the rows themselves stay where they are
        parts, step = self.table.parts_of(named), (self.table.last_step() or 0) + 1
        old = self.table.read(parts)
        spans = follow_versions(old, rows.select(*OBJECT_KEY, *[f.name for f in self.table.schema.fields if f.name not in (*OBJECT_KEY, *SPAN)]), named, self.table.part())
        self.table.replace(old.join(named, OBJECT_KEY, "left_anti"), parts, step, gathered=spans)
        self.known.upsert(named, (self.known.last_step() or 0) + 1)
        return fresh.num_rows
