"""Audit queries over the run log, the object log and the published layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.ordering import top_per_key
from snapshelf.functions.timefmt import utc_date
from snapshelf.operators.retention import sync_runs
from snapshelf.operators.versions import VERSION_KEY, create_rows, live_versions, sync_rows
from snapshelf.sources.schemas import OBJECT_KEY, OBJECT_LOG
from snapshelf.sources.tables import user_objects

WAITING = "WAIT TO COMPLETE"
DUE_KEY = ["scheduler_session_id", "partition_id"]


def _latest_after_due(due: DataFrame, run_log: DataFrame, statuses: tuple[str, ...] | None) -> DataFrame:
    """Per due partition, the latest log row after it was due (ties: larger id)."""
    log = run_log
    if statuses is not None:
        log = log.filter(F.col("status").isin(*statuses))
    log = log.select(*DUE_KEY, F.col("create_ts").alias("_ts"), F.col("id").alias("_id"), "session_id", "status")
    cand = due.select(*DUE_KEY, F.col("create_ts").alias("_due")).join(
        log, DUE_KEY, "inner").filter(F.col("_ts") > F.col("_due"))
    best = top_per_key(cand.drop("_due"), DUE_KEY, [F.col("_ts"), F.col("_id")])
    return due.select(*DUE_KEY).join(best, DUE_KEY, "left")


def job_status(due: DataFrame, run_log: DataFrame) -> DataFrame:
    """Latest status of every expected worker partition logged after it was
    due; ``WAIT TO COMPLETE`` with session 0 when nothing was logged."""
    j = _latest_after_due(due, run_log, None)
    return j.select(*DUE_KEY, F.coalesce("session_id", F.lit(0).cast("long")).alias("session_id"),
                    F.coalesce("status", F.lit(WAITING)).alias("status"))


def job_status_begin(due: DataFrame, run_log: DataFrame) -> DataFrame:
    """Latest ``BEGIN`` of every expected worker partition logged after it was
    due: which workers started at all."""
    j = _latest_after_due(due, run_log, ("BEGIN",))
    return j.select(*DUE_KEY, F.coalesce("session_id", F.lit(0).cast("long")).alias("session_id"),
                    F.col("_ts").alias("begin_ts"))


def paired_calls(run_log: DataFrame) -> DataFrame:
    """Each ``BEGIN`` row with its outcome: the earliest ``END`` or ``FAILURE``
    of the same session and method at or after it (ties: smaller id), as a
    struct ``_out`` of ``(ts, st, id)``; NULL while the call still runs.

    Starts and outcomes are merged in time order per (session, method) and
    each start looks forward to the next outcome, so no start is paired with
    every outcome of its session.
    """
    ev = run_log.filter(F.col("status").isin("BEGIN", "END", "FAILURE")).select(
        "scheduler_session_id", "session_id", "method", "partition_id", "id", "create_ts", "status",
        F.when(F.col("status") == "BEGIN", F.lit(0)).otherwise(F.lit(1)).alias("_kind"))
    outcome = F.when(F.col("_kind") == 1, F.struct(F.col("create_ts").alias("ts"), F.col("status").alias("st"),
                                                  F.col("id").alias("id")))
    w = (Window.partitionBy("session_id", "method").orderBy("create_ts", "_kind", "id")
               .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return ev.withColumn("_out", F.first(outcome, ignorenulls=True).over(w)).filter(F.col("_kind") == 0)


def call_durations(run_log: DataFrame) -> DataFrame:
    """Each logged call start with its outcome (``END``, ``FAILURE``, or
    ``RUNNING`` when none) and its duration in seconds."""
    nxt = paired_calls(run_log)
    return nxt.select("session_id", "method", "partition_id", F.col("create_ts").alias("begin_ts"),
                      F.coalesce(F.col("_out.st"), F.lit("RUNNING")).alias("outcome"),
                      ((F.unix_micros(F.col("_out.ts")) - F.unix_micros(F.col("create_ts"))).cast("double")
                       / F.lit(1e6)).alias("seconds"))


def failure_summary(run_log: DataFrame) -> DataFrame:
    """Per UTC day and method: calls, ended, failed, still running, failure rate."""
    c = call_durations(run_log)
    return (c.groupBy(utc_date(F.col("begin_ts")).alias("day"), "method")
             .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("outcome") == "END").alias("ended"),
                  F.count_if(F.col("outcome") == "FAILURE").alias("failed"),
                  F.count_if(F.col("outcome") == "RUNNING").alias("running"))
             .withColumn("failure_rate", F.col("failed").cast("double") / F.col("calls")))


def missing_objects(catalog: DataFrame, object_log: DataFrame, published: DataFrame) -> DataFrame:
    """For every object name seen anywhere (upper case, schema ignored), the
    first stage where it is missing: ``source``, ``snapshot`` (no live
    version), ``published``, else ``present``.  Names match whole."""
    src = user_objects(catalog).select(F.upper("object_name").alias("name")).distinct()
    logged = object_log.select(F.upper("object_name").alias("name")).distinct()
    pub = published.select(F.upper("view_name").alias("name")).distinct()
    live = live_versions(object_log).select(F.upper("object_name").alias("name")).distinct()
    names = src.union(logged).union(pub).distinct()
    j = (names.join(src.withColumn("_s", F.lit(True)), "name", "left")
              .join(live.withColumn("_l", F.lit(True)), "name", "left")
              .join(pub.withColumn("_p", F.lit(True)), "name", "left"))
    stage = (F.when(F.col("_s").isNull(), F.lit("source")).when(F.col("_l").isNull(), F.lit("snapshot"))
              .when(F.col("_p").isNull(), F.lit("published")).otherwise(F.lit("present")))
    return j.select("name", stage.alias("stage"))


def run_log_search(run_log: DataFrame, text: str) -> DataFrame:
    """Log rows whose message contains ``text``, both folded to lower case."""
    return run_log.filter(F.lower("message").contains(text.lower())).select(
        "id", "create_ts", "session_id", "method", "status")


def object_history(object_log: DataFrame, prefix: str) -> DataFrame:
    """Every log row of objects whose name starts with ``prefix``, ignoring case."""
    return object_log.filter(F.upper("object_name").startswith(prefix.upper())).select(
        "run_id", *OBJECT_KEY, "action", "curr_schema_name", "curr_table_version", "create_ts")


def carried_forward_objects(object_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Objects the newest sync run still references although the source
    catalog no longer lists them, with the run that created their version."""
    newest = sync_runs(object_log).agg(F.max("run_id").alias("run_id"))
    rows = sync_rows(object_log).join(newest, "run_id", "left_semi").select(*VERSION_KEY).distinct()
    gone = rows.join(catalog.select(*OBJECT_KEY).distinct(), OBJECT_KEY, "left_anti")
    created = create_rows(object_log).select(*VERSION_KEY, F.col("run_id").alias("last_create_run"))
    return gone.join(created, VERSION_KEY, "left")


def duplicate_log_rows(object_log: DataFrame) -> DataFrame:
    """Log rows appended more than once (all columns equal, NULLs equal)."""
    return (object_log.groupBy(*OBJECT_LOG.names).agg(F.count(F.lit(1)).alias("copies"))
                      .filter(F.col("copies") > 1)
                      .select("run_id", *OBJECT_KEY, "action", "curr_table_version", "copies"))


def verify_copies(object_log: DataFrame) -> DataFrame:
    """Logged copies whose source and target disagree in row count or digest;
    copies without both digests are ``unchecked``."""
    c = create_rows(object_log)
    mismatch = (~F.col("source_row_count").eqNullSafe(F.col("target_row_count"))
                | (F.col("source_fingerprint").isNotNull() & F.col("target_fingerprint").isNotNull()
                   & (F.col("source_fingerprint") != F.col("target_fingerprint"))))
    status = (F.when(mismatch, F.lit("mismatch"))
               .when(F.col("source_fingerprint").isNull() | F.col("target_fingerprint").isNull(), F.lit("unchecked"))
               .otherwise(F.lit("ok")))
    return c.select(*VERSION_KEY, "source_fingerprint", "target_fingerprint", "source_row_count",
                    "target_row_count", status.alias("status"))
