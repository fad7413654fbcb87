"""Loading delivered notification files into the feed table.

Files are read with the declared schema (no inference).  Rows missing a
required value go to a quarantine table with a reason; valid rows are
de-duplicated exactly and appended to the feed table, minus rows the table
already holds, so loading the same files again adds nothing.  Values are kept
as delivered: no case folding, trimming or time-zone shift.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.sources import files
from snapshelf.sources.schemas import NOTICES

NOTICE_COLUMNS = NOTICES.names
QUARANTINE = T.StructType([*NOTICES.fields, T.StructField("reason", T.StringType())])
REQUIRED = ["view_name", "resource_id", "delivery_version", "ingestion_dt"]


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Delivered notification files with the declared schema."""
    return spark.read.schema(NOTICES).parquet(path)


def invalid_reason() -> Column:
    """Why a notice is invalid (NULL for a valid one)."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    return reason


def split_notices(notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid distinct rows, invalid rows with a reason)``."""
    tagged = notices.select(*NOTICE_COLUMNS, invalid_reason().alias("reason"))
    valid = tagged.filter(F.col("reason").isNull()).select(*NOTICE_COLUMNS).dropDuplicates()
    bad = tagged.filter(F.col("reason").isNotNull())
    return valid, bad


def new_rows(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``valid`` not yet in ``existing`` (all columns, NULL equals NULL)."""
    cond = [valid[c].eqNullSafe(existing[c]) for c in NOTICE_COLUMNS]
    return valid.join(existing, cond, "left_anti")


def read_feed(spark: SparkSession, feed_dir: str, skip_load: str | None = None,
              schema: T.StructType = NOTICES) -> DataFrame | None:
    """Rows of the feed table (or, with its schema, of the quarantine table),
    optionally without one load's folder."""
    if not files.exists(spark, feed_dir):
        return None
    df = spark.read.schema(schema).parquet(feed_dir)
    if skip_load is not None:
        df = df.filter(~F.col("_metadata.file_path").contains(f"/load={skip_load}/"))
    return df.select(*schema.names)


def append_notices(spark: SparkSession, notices: DataFrame, feed_dir: str, quarantine_dir: str,
                   load_id: str | None = None) -> int:
    """Validate, quarantine, de-duplicate and append; returns the rows added.

    Each load writes its own sub-folder, so a failed load leaves no partial
    rows in the table and a reload of the same files adds nothing, to the
    feed or to the quarantine.
    """
    load = load_id or f"L{uuid.uuid4().hex}"
    valid, bad = split_notices(notices)
    # A replayed load is compared with everything but its own earlier output,
    # so replaying it rewrites the same rows instead of dropping them.
    existing = read_feed(spark, feed_dir, skip_load=load)
    fresh = valid if existing is None else new_rows(valid, existing)
    target = f"{feed_dir}/load={load}"
    fresh.write.mode("overwrite").parquet(target)
    held = read_feed(spark, quarantine_dir, skip_load=load, schema=QUARANTINE)
    fresh_bad = bad if held is None else new_rows(bad, held)
    fresh_bad.write.mode("overwrite").parquet(f"{quarantine_dir}/load={load}")
    return spark.read.schema(NOTICES).parquet(target).count()


def load_change_notices(spark: SparkSession, path: str, feed_dir: str, quarantine_dir: str) -> DataFrame:
    """Load the notification files at ``path`` into the feed table and return
    the table's rows."""
    append_notices(spark, read_notices(spark, path), feed_dir, quarantine_dir)
    return read_feed(spark, feed_dir)
