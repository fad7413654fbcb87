"""Result tables that streaming jobs upsert into, one step per micro-batch.

A batch writes only the parts of the table that hold its keys.  A batch that is replayed after a
restart replaces its own step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapshelf.plans.keyed import KeyedTable


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    return KeyedTable(spark, table_dir, schema, ()).read()


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, keys: Sequence[str], batch_id: int) -> None:
    """Replace the rows of ``keys`` found in ``updates`` and add new ones."""
    KeyedTable(spark, table_dir, updates.schema, keys).upsert(updates, batch_id)
