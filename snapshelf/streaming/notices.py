"""Streaming jobs over delivered notification files.

* :func:`ingest_notices` -- continuous load into the feed table: declared
  schema, quarantine, exact repeats dropped across batches and restarts.
* :func:`latest_notice_table` -- a table of the newest notice per object,
  kept by a streaming aggregation (state store) and upserted per batch.
* :func:`hourly_notice_counts` -- distinct notices per object and hour of
  ingestion (event time), with a watermark that tolerates late arrivals.

All jobs checkpoint to a folder the caller names; a restart resumes there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapshelf.functions.timefmt import instant_as_wall, wall_as_instant
from snapshelf.sources.notices import NOTICE_COLUMNS, append_notices, split_notices
from snapshelf.sources.schemas import NOTICES
from snapshelf.streaming import tables


def notice_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Notification files in the folder ``path`` (optionally only names
    matching ``pattern``) as a stream, with the declared schema."""
    reader = spark.readStream.schema(NOTICES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingest_notices(spark: SparkSession, source: str, feed_dir: str, quarantine_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   pattern: str | None = None) -> StreamingQuery:
    """Append each micro-batch to the feed table as load ``B<batch id>``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        append_notices(spark, batch, feed_dir, quarantine_dir, load_id=f"B{batch_id:012d}")

    stream = notice_stream(spark, source, max_files_per_trigger, pattern)
    return _start(stream.writeStream.foreachBatch(load), checkpoint, available_now)


LATEST_SCHEMA = T.StructType([NOTICES[c] for c in NOTICE_COLUMNS])


def latest_notice_table(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        pattern: str | None = None) -> StreamingQuery:
    """Keep the newest notice per ``view_name`` (ingestion, then notification
    with NULL lowest, then delivery version) in an upserted table.

    The ranking is a streaming ``max`` over a struct, so the state store
    holds one row per object; update mode emits only objects whose newest
    notice changed, and each batch upserts those into the table.
    """
    valid, _ = split_notices(notice_stream(spark, source, max_files_per_trigger, pattern))
    top = valid.groupBy("view_name").agg(
        F.max(F.struct("ingestion_dt", "notification_dt", "delivery_version", "resource_id")).alias("_top"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("view_name", F.col("_top.resource_id").alias("resource_id"),
                               F.col("_top.delivery_version").alias("delivery_version"),
                               F.col("_top.ingestion_dt").alias("ingestion_dt"),
                               F.col("_top.notification_dt").alias("notification_dt"))
        tables.upsert(spark, table_dir, updates, ["view_name"], batch_id)

    return _start(top.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def tick(spark: SparkSession, ticks: str, now: dt.datetime) -> None:
    """Tell :func:`hourly_notice_counts` that the provider's wall clock shows ``now``."""
    row = [(None, None, None, now.replace(tzinfo=None), None)]
    spark.createDataFrame(row, NOTICES).coalesce(1).write.mode("append").parquet(ticks)


COUNT_SCHEMA = T.StructType([T.StructField("view_name", T.StringType()),
                             T.StructField("window_start", T.TimestampNTZType()),
                             T.StructField("notices", T.LongType())])


def hourly_notice_counts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                         lateness: str = "7 days", emit: str = "append",
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         pattern: str | None = None, ticks: str | None = None) -> StreamingQuery:
    """Distinct notices per object in tumbling one-hour windows of ingestion
    time (provider wall clock, unconverted).

    A watermark of ``lateness`` bounds the state of both the de-duplication
    and the window counts.  ``emit="append"`` writes each window once, after
    the watermark has passed it; ``emit="update"`` upserts running counts, so
    the table is complete at any moment.

    Windows close only as event time goes on.  ``ticks`` names a folder to which :func:`tick` writes
    how far the provider's clock is, so that windows also close while no notices arrive.
    """
    valid, _ = split_notices(notice_stream(spark, source, max_files_per_trigger, pattern))
    if ticks is not None:                                # a tick passes as a notice without a name until the windows are counted
        valid = valid.unionByName(notice_stream(spark, ticks))
    # Watermarks need a zoned event time: carry the wall clock as the instant
    # that renders as it in UTC, and turn window starts back into wall times.
    timed = valid.withColumn("_event", wall_as_instant(F.col("ingestion_dt")))
    deduped = timed.withWatermark("_event", lateness).dropDuplicates(NOTICE_COLUMNS + ["_event"])
    counts = (deduped.groupBy("view_name", F.window("_event", "1 hour").alias("w"))
                     .agg(F.count(F.lit(1)).alias("notices"))
                     .select("view_name", instant_as_wall(F.col("w.start")).alias("window_start"), "notices"))

    if emit == "append":
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.filter("view_name IS NOT NULL").write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")
        writer = counts.writeStream.outputMode("append").foreachBatch(write)
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            tables.upsert(spark, table_dir, batch.filter("view_name IS NOT NULL"), ["view_name", "window_start"], batch_id)
        writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_counts(spark: SparkSession, table_dir: str, emit: str = "append") -> DataFrame:
    if emit == "append":
        return spark.read.schema(COUNT_SCHEMA).parquet(table_dir).select(*COUNT_SCHEMA.names)
    return tables.read_current(spark, table_dir, COUNT_SCHEMA)
