"""Reading the relations of a source, a store listing or a log from a folder.

A folder holds one Parquet table per relation, ``<root>/<name>.parquet``.
Metadata relations are read with their declared schema (no inference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.sources import files, schemas

#: Schema of the source's own system catalog, which is never synced.
SYSTEM_SCHEMA = "INFORMATION_SCHEMA"

_DECLARED = {
    "object_log": schemas.OBJECT_LOG,
    "run_log": schemas.RUN_LOG,
    "source_catalog": schemas.CATALOG,
    "target_catalog": schemas.CATALOG,
    "change_notices": schemas.NOTICES,
    "published_views": schemas.PUBLISHED,
    "due_partitions": schemas.DUE_PARTITIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; metadata relations use their declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(root, name))


def stream_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the pattern of its files' names: a table is one file in ``root`` or a folder of files."""
    path = table_path(root, name)
    return (path, None) if files.is_folder(spark, path) else (root, path.rpartition("/")[2])


def user_objects(catalog: DataFrame) -> DataFrame:
    """Catalog rows outside the system schema (exact, case-sensitive)."""
    return catalog.filter(F.col("object_schema") != F.lit(SYSTEM_SCHEMA))
