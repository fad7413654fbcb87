"""Worker partition status, maintained continuously from the run-log stream.

Each log row is joined to the static table of partitions a sync expected
(stream-static join on session and partition, keeping rows logged after the
partition was due); a streaming ``max`` over ``(create_ts, id)`` keeps the
latest row per partition in the state store, and each micro-batch upserts the
partitions whose status changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapshelf.operators.audit import DUE_KEY, WAITING
from snapshelf.sources.schemas import RUN_LOG
from snapshelf.streaming import tables

STATUS_SCHEMA = T.StructType([T.StructField("scheduler_session_id", T.LongType()),
                              T.StructField("partition_id", T.IntegerType()),
                              T.StructField("session_id", T.LongType()),
                              T.StructField("status", T.StringType())])


def job_status_stream(spark: SparkSession, run_log_source: str, due: DataFrame, table_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, pattern: str | None = None) -> StreamingQuery:
    """Upsert the latest status of every due partition as log files arrive."""
    reader = spark.readStream.schema(RUN_LOG)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(run_log_source)
    due_ts = due.select(*DUE_KEY, F.col("create_ts").alias("_due"))
    cand = log.join(due_ts, DUE_KEY, "inner").filter(F.col("create_ts") > F.col("_due"))
    latest = cand.groupBy(*DUE_KEY).agg(F.max(F.struct("create_ts", "id", "session_id", "status")).alias("_top"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*DUE_KEY, F.col("_top.session_id").alias("session_id"),
                               F.col("_top.status").alias("status"))
        tables.upsert(spark, table_dir, updates, DUE_KEY, batch_id)

    w = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_status(spark: SparkSession, due: DataFrame, table_dir: str) -> DataFrame:
    """Status of every expected partition; ``WAIT TO COMPLETE`` with session 0
    where no row was logged after it was due."""
    t = tables.read_current(spark, table_dir, STATUS_SCHEMA)
    return (due.select(*DUE_KEY).join(t, DUE_KEY, "left")
               .select(*DUE_KEY, F.coalesce("session_id", F.lit(0).cast("long")).alias("session_id"),
                       F.coalesce("status", F.lit(WAITING)).alias("status")))
