"""Catalogs built from file listings.

A source laid out as one Parquet table per object
(``<root>/<schema>/<name>/``) is listed without reading its content: the
``binaryFile`` source yields each file's size and modification time, and row
counts come from Parquet footers.  All tables are counted in one job (one
scan branch per table, footers only).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.sources import files
from snapshelf.sources.schemas import CATALOG


def token_name(token: Column) -> Column:
    """Name stored in a directory token (``x-<hex>`` or the name itself)."""
    return F.when(token.startswith("x-"), F.decode(F.unhex(F.substring(token, F.lit(3), F.length(token))), "UTF-8")).otherwise(token)


def folder_catalog(spark: SparkSession, root: str, catalog_name: str) -> DataFrame:
    """Catalog of ``<root>/<schema>/<table>/`` Parquet tables: type, bytes,
    rows and last change of each, in the source catalog's shape."""
    root = root.rstrip("/")
    tables = [(schema, name) for schema in files.list_dirs(spark, root)
              for name in files.list_dirs(spark, f"{root}/{schema}") if not name.startswith(("_", "."))]
    if not tables:
        return spark.createDataFrame([], CATALOG)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(root)
               .select(F.regexp_extract("path", rf"/([^/]+)/([^/]+)/[^/]+$", 1).alias("object_schema"),
                       F.regexp_extract("path", rf"/([^/]+)/([^/]+)/[^/]+$", 2).alias("object_name"),
                       "length", "modificationTime")
               .groupBy("object_schema", "object_name")
               .agg(F.sum("length").alias("bytes"), F.max("modificationTime").alias("last_altered")))
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{root}/{s}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(s).alias("object_schema"), F.lit(n).alias("object_name"), "row_count")
        for s, n in tables])
    return (listing.join(counts, ["object_schema", "object_name"], "right")
            .select(F.lit("BASE TABLE").alias("object_type"), F.lit(catalog_name).alias("object_catalog"),
                    "object_schema", "object_name", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                    F.col("row_count").cast("long"), F.col("last_altered").cast("timestamp")))
