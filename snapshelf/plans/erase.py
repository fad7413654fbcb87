"""Erasing rows from every stored version, for instance when a provider withdraws their licence.

Versions are otherwise never changed.  An erasure keeps their numbers, their places in runs and
published names; only the rows go, with the files that held them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.timefmt import copy_name
from snapshelf.operators.versions import create_rows
from snapshelf.plans.store import COPY, NS, SnapshotStore, dir_token_col
from snapshelf.plans.sync import _run
from snapshelf.sources.listing import token_name
from snapshelf.sources.schemas import OBJECT_KEY


def _names(store: SnapshotStore, found: DataFrame) -> DataFrame:
    """Object and version of folders: those that the log gives, or for copies that no run logged those in the folders' names."""
    logged = (create_rows(store.object_log()).select(*OBJECT_KEY, F.col("curr_table_version").cast("int").alias("table_version"),
                                                     dir_token_col(F.col("curr_schema_name")).alias(NS),
                                                     dir_token_col(copy_name(F.col("object_name"), F.col("curr_table_version"))).alias(COPY))
              .dropDuplicates([NS, COPY]))
    schema, copy = token_name(F.col(NS)), token_name(F.col(COPY))
    parts = {"object_schema": F.regexp_replace(schema, r"_\d{4}_\d\d_\d\d$", ""), "object_name": F.regexp_extract(copy, r"(?s)^(.*)_\d+$", 1),
             "table_version": F.regexp_extract(copy, r"_(\d+)$", 1).cast("int")}
    return found.join(logged, [NS, COPY], "left").withColumns({name: F.coalesce(name, part) for name, part in parts.items()})


def erase_rows(spark: SparkSession, store: SnapshotStore, withdrawn: Column, columns: str) -> DataFrame:
    """Erase the rows for which ``withdrawn`` is true from every version, copies that no run logged included.

    ``columns`` names the columns that ``withdrawn`` reads, with their types (``"symbol string"``).  One scan
    of these columns finds the versions to rewrite; the others aren't touched.  Returns one row per rewritten
    version: rows removed, and rows read back from it afterwards.  A version left empty keeps its columns.

    An erasure that was stopped can be run again: each version has either all its rows or none of the
    withdrawn ones, and files that were already replaced are deleted first.  Row histories, totals and replicas
    made from the store hold rows of their own, and a source that still has the rows brings them
    back with its next new version.
    """
    gone = F.coalesce(withdrawn, F.lit(False))

    def body(_session: int) -> DataFrame:
        store.finish_rewrites()
        found = store.scan_versions(columns).filter(gone).groupBy(NS, COPY).agg(F.count("*").alias("removed_rows")).collect()
        versions = [(r[NS], r[COPY]) for r in found]
        store.rewrite_versions(versions, lambda rows: rows.filter(~gone))
        left = {(r[NS], r[COPY]): r for r in store.scan_versions(columns, versions).groupBy(NS, COPY)
                .agg(F.count("*").alias("rows"), F.count_if(gone).alias("still")).collect()}
        if any(r["still"] for r in left.values()):
            raise RuntimeError("some versions still hold withdrawn rows")
        rows = [(*v, r["removed_rows"], left[v]["rows"] if v in left else 0) for v, r in zip(versions, found, strict=True)]
        out = spark.createDataFrame(rows, f"{NS} string, {COPY} string, removed_rows long, row_count long")
        return _names(store, out).select(*OBJECT_KEY, "table_version", "removed_rows", "row_count")

    return _run(store, "ERASE", body, "call ERASE")
