"""Streaming jobs run over a folder of input tables as a finite stream.

Each takes ``(spark, root)``, streams ``<root>/change_notices.parquet`` (or
the run log), a file or a folder of files, from its start with ``trigger(availableNow=True)``, keeps its
state and output in a fresh folder under the session's checkpoint root, and
returns the resulting table once the stream has processed every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.plans.store import new_work_dir
from snapshelf.sources.notices import read_feed
from snapshelf.sources.tables import read_table, stream_place
from snapshelf.streaming import notices as sn
from snapshelf.streaming import status as ss
from snapshelf.streaming import tables


def run_to_end(query) -> None:
    """Wait for an available-now stream and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_notice_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Feed table loaded from the notice stream: valid rows, each once."""
    work = new_work_dir(spark, "ingest")
    source, pattern = stream_place(spark, root, "change_notices")
    run_to_end(sn.ingest_notices(spark, source, f"{work}/feed", f"{work}/quarantine", f"{work}/checkpoint",
                                 pattern=pattern))
    return read_feed(spark, f"{work}/feed")


def stream_latest_notice(spark: SparkSession, root: str) -> DataFrame:
    """Newest notice per feed object, kept by upsert as notices stream in."""
    work = new_work_dir(spark, "latest")
    source, pattern = stream_place(spark, root, "change_notices")
    run_to_end(sn.latest_notice_table(spark, source, f"{work}/table", f"{work}/checkpoint", pattern=pattern))
    return tables.read_current(spark, f"{work}/table", sn.LATEST_SCHEMA)


def stream_notice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct notices per object and hour of ingestion, each window written once.

    A tick from eight days after the last notice closes the windows at the end."""
    work = new_work_dir(spark, "counts")
    last = read_table(spark, root, "change_notices").agg(F.max("ingestion_dt")).first()[0] or dt.datetime(2000, 1, 1)
    sn.tick(spark, f"{work}/ticks", last + dt.timedelta(days=8))
    source, pattern = stream_place(spark, root, "change_notices")
    run_to_end(sn.hourly_notice_counts(spark, source, f"{work}/table", f"{work}/checkpoint", pattern=pattern, ticks=f"{work}/ticks"))
    return sn.read_counts(spark, f"{work}/table")


def stream_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every expected worker partition, kept from the run-log stream."""
    work = new_work_dir(spark, "status")
    due = read_table(spark, root, "due_partitions")
    source, pattern = stream_place(spark, root, "run_log")
    run_to_end(ss.job_status_stream(spark, source, due, f"{work}/table", f"{work}/checkpoint", pattern=pattern))
    return ss.current_status(spark, due, f"{work}/table")
