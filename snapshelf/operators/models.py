"""Learning from the history: what a copy costs and what will change next.

Both models are fitted from aggregates computed by Spark (sufficient
statistics, counts per object), so only a handful of numbers per model or
one row per object ever leave the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.ordering import global_positions
from snapshelf.operators.audit import DUE_KEY, paired_calls
from snapshelf.operators.retention import sync_runs
from snapshelf.operators.versions import create_rows, latest_create, sync_rows
from snapshelf.sources.schemas import OBJECT_KEY
from snapshelf.sources.tables import user_objects

#: Method and message patterns of the run log: a worker's outcome lists its
#: copies as ``<epoch> copy SCHEMA.NAME`` lines; a sync's outcome names its run.
WORKER_METHOD = "PROCESS_SYNC_TASKS"
SYNC_METHOD = "SYNC"
COPY_LINE = r"copy ([^\n]+)"
RUN_IN_MESSAGE = r"run ([0-9]+)"


def worker_copies(run_log: DataFrame, due: DataFrame, object_log: DataFrame) -> DataFrame:
    """One row per finished worker partition of a sync: its duration, the
    number of objects it copied and their bytes and rows."""
    calls = paired_calls(run_log.filter(F.col("method") == WORKER_METHOD)).filter(F.col("_out.st") == "END")
    msgs = run_log.select(F.col("id").alias("_oid"), "message")
    spans = (calls.join(msgs, F.col("_out.id") == F.col("_oid"))
                  .select("scheduler_session_id", "partition_id",
                          ((F.unix_micros("_out.ts") - F.unix_micros("create_ts")) / F.lit(1e6)).alias("seconds"),
                          F.explode(F.regexp_extract_all("message", F.lit(COPY_LINE), 1)).alias("_obj")))
    spans = spans.join(due.select(*DUE_KEY), DUE_KEY, "left_semi")
    runs = (run_log.filter((F.col("method") == SYNC_METHOD) & (F.col("status") == "END"))
                   .select("scheduler_session_id",
                           F.regexp_extract("message", RUN_IN_MESSAGE, 1).try_cast("long").alias("run_id"))
                   .filter(F.col("run_id").isNotNull()).distinct())
    objs = spans.select("scheduler_session_id", "partition_id", "seconds",
                        F.substring_index("_obj", ".", 1).alias("object_schema"),
                        F.expr("substring(_obj, instr(_obj, '.') + 1)").alias("object_name"))
    sizes = create_rows(object_log).select("run_id", *OBJECT_KEY, "target_bytes", "target_row_count")
    joined = objs.join(runs, "scheduler_session_id").join(sizes, ["run_id", *OBJECT_KEY], "inner")
    return joined.groupBy(*DUE_KEY, "run_id").agg(
        F.first("seconds").alias("seconds"), F.count(F.lit(1)).cast("double").alias("objects"),
        (F.sum("target_bytes") / F.lit(1e9)).alias("gb"), (F.sum("target_row_count") / F.lit(1e6)).alias("mrows"))


def _nonnegative_fit(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least squares with non-negative coefficients for a few features, from
    the normal equations: the best of all feature subsets whose
    unconstrained fit is non-negative."""
    k = len(xty)
    best, best_sse = np.zeros(k), 0.0
    for mask in range(1, 2 ** k):
        idx = [i for i in range(k) if mask >> i & 1]
        sub = np.linalg.lstsq(xtx[np.ix_(idx, idx)], xty[idx], rcond=None)[0]
        if (sub < 0).any():
            continue
        beta = np.zeros(k)
        beta[idx] = sub
        # SSE up to the constant y'y: b'X'Xb - 2 b'X'y.
        sse = float(beta @ xtx @ beta - 2 * beta @ xty)
        if sse < best_sse:
            best, best_sse = beta, sse
    return best


def copy_duration_model(run_log: DataFrame, due: DataFrame, object_log: DataFrame) -> DataFrame:
    """Fit ``seconds = a * objects + b * gb`` over finished worker partitions,
    with ``a, b >= 0``: a fixed overhead per object plus a cost per gigabyte.
    ``objects_per_gb = b / a`` is the learned counterpart of the fixed cost
    weight (a gigabyte costs as much as that many objects' overhead).  The
    normal equations are summed by Spark; the 2x2 solve runs on the driver."""
    spark = run_log.sparkSession
    feats = ["objects", "gb"]
    data = worker_copies(run_log, due, object_log)
    stats = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a in feats for b in feats]
    stats += [F.sum(F.col(a) * F.col("seconds")).alias(f"{a}*y") for a in feats]
    stats += [F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("sy"), F.sum(F.col("seconds") ** 2).alias("syy")]
    agg = data.agg(*stats).collect()[0]
    n = int(agg["n"])
    a = b = r2 = mae = None
    if n >= len(feats):
        xtx = np.array([[agg[f"{x}*{y}"] or 0.0 for y in feats] for x in feats], dtype=float)
        xty = np.array([agg[f"{x}*y"] or 0.0 for x in feats], dtype=float)
        a, b = (float(v) for v in _nonnegative_fit(xtx, xty))
        pred = F.lit(a) * F.col("objects") + F.lit(b) * F.col("gb")
        err = data.agg(F.sum((F.col("seconds") - pred) ** 2), F.avg(F.abs(F.col("seconds") - pred))).collect()[0]
        sst = agg["syy"] - agg["sy"] ** 2 / n
        r2 = None if not sst else float(1 - err[0] / sst)
        mae = float(err[1])
    ratio = None if not a or b is None else b / a
    return spark.createDataFrame(
        [(n, a, b, ratio, r2, mae)],
        "partitions long, seconds_per_object double, seconds_per_gb double, objects_per_gb double, "
        "r2 double, mean_abs_error double")


def next_change_forecast(object_log: DataFrame, catalog: DataFrame, recent: int = 14) -> DataFrame:
    """Per listed object: the chance that the next sync copies it, and the
    bytes that would move, ranked for ordering copies and sizing the cluster.

    An object never copied, or whose catalog change time is later than the
    source commit time its latest copy recorded, changes for sure.  Otherwise
    the chance is its smoothed change frequency over the ``recent`` newest
    sync runs it appears in: ``(changes + 1) / (runs + 2)``.
    """
    w = Window.orderBy(F.col("run_id").desc())
    runs = sync_runs(object_log).select("run_id", F.row_number().over(w).alias("_age"))
    seen = (sync_rows(object_log).select(*OBJECT_KEY, "run_id", "action").join(runs, "run_id")
            .groupBy(*OBJECT_KEY).agg(
                F.count_distinct("run_id").alias("runs_seen"),
                F.count_distinct(F.when(F.col("action") == "CREATE", F.col("run_id"))).alias("changes"),
                F.count_distinct(F.when(F.col("_age") <= recent, F.col("run_id"))).alias("_recent_runs"),
                F.count_distinct(F.when((F.col("_age") <= recent) & (F.col("action") == "CREATE"), F.col("run_id")))
                 .alias("recent_changes")))
    latest = latest_create(object_log).select(*OBJECT_KEY, "source_commit_ts", F.col("target_bytes").alias("_tb"))
    cat = user_objects(catalog).select(*OBJECT_KEY, "bytes", "last_altered")
    j = cat.join(seen, OBJECT_KEY, "left").join(latest, OBJECT_KEY, "left")
    altered = F.col("source_commit_ts").isNull() | (F.col("last_altered") > F.col("source_commit_ts"))
    p = F.when(altered, F.lit(1.0)).otherwise(
        (F.col("recent_changes") + 1).cast("double") / (F.col("_recent_runs") + 2))
    scored = j.select(*OBJECT_KEY, F.coalesce("runs_seen", F.lit(0)).alias("runs_seen"),
                      F.coalesce("changes", F.lit(0)).alias("changes"),
                      F.coalesce("recent_changes", F.lit(0)).alias("recent_changes"),
                      altered.alias("altered_since_copy"), p.alias("p_change"),
                      (p >= 0.5).alias("predicted_change"),
                      (p * F.coalesce("bytes", "_tb", F.lit(0))).alias("expected_bytes"))
    ranked = global_positions(scored, [F.col("expected_bytes").desc(), F.col("object_schema"), F.col("object_name")],
                              position="priority")
    return ranked.withColumn("priority", F.col("priority").cast("int"))
