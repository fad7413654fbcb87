"""Compaction: expire versions no retained or published run uses.

Order of steps, so that a crash at any point is repaired by running again:
log the ``DROP`` rows (one commit), delete the dropped copies that still
exist (including leftovers of earlier failed deletions), remove dated
schemas left without a live version, log the outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.timefmt import copy_name
from snapshelf.operators.retention import drop_records, expired_versions
from snapshelf.operators.versions import live_versions
from snapshelf.plans.store import COPY, NS, SnapshotStore, dir_token_col


def delete_dropped(spark: SparkSession, store: SnapshotStore) -> int:
    """Delete the copies that the log says are dropped, and dated schemas without a live version; returns how many dropped copies there were."""
    log = store.version_log()
    store.finish_rewrites()
    have = store.copies()
    dropped = (log.filter(F.col("action") == "DROP")
                  .select(dir_token_col(F.col("curr_schema_name")).alias(NS),
                          dir_token_col(copy_name(F.col("object_name"), F.col("curr_table_version"))).alias(COPY))
                  .distinct().withColumn("dropped", F.lit(True)))
    live = live_versions(log).select(dir_token_col(F.col("curr_schema_name")).alias(NS)).distinct().withColumn("live", F.lit(True))
    gone = (have.join(dropped, [NS, COPY], "left").join(live, NS, "left").filter("dropped OR live IS NULL")
            .select(NS, COPY, F.coalesce("dropped", F.lit(False)).alias("dropped")).collect())
    store.delete_versions((r[NS], r[COPY]) for r in gone)
    return sum(r["dropped"] for r in gone)


def compact(spark: SparkSession, store: SnapshotStore, keep: int, run_id: int | None = None,
            now: dt.datetime | None = None) -> DataFrame:
    """Expire, log, delete and clean up; returns this compaction's ``DROP``
    rows (none when there was nothing to expire: the job is idempotent)."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    now = now or dt.datetime.now(dt.timezone.utc)
    session = store.new_id()
    store.log_call("COMPACT", "BEGIN", f"call COMPACT {keep}", session)
    try:
        log = store.version_log(keep)
        protected = store.published_versions()
        # The versions to drop are the list this job acts on: evaluate once.
        expired_list = expired_versions(log, keep, protected).toArrow()
        rid = run_id
        if expired_list.num_rows:
            expired = spark.createDataFrame(expired_list)
            rid = rid if rid is not None else store.next_run_id(now + dt.timedelta(minutes=30))
            if not store.object_log().filter(F.col("run_id") == rid).isEmpty():
                raise ValueError(f"run {rid} is in the log already; its rows would be lost")
            store.commit_run(drop_records(log, expired, rid, now), rid)
        deleted = delete_dropped(spark, store)
    except BaseException as exc:
        store.log_call("COMPACT", "FAILURE", f"call COMPACT {keep}\n{type(exc).__name__}: {exc}", session)
        raise
    store.log_call("COMPACT", "END", f"call COMPACT {keep}: {deleted} copies deleted", session)
    if not expired_list.num_rows:
        return log.limit(0)
    return store.object_log().filter((F.col("run_id") == rid) & (F.col("action") == "DROP"))
