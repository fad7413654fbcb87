"""Retention: which runs are kept, which versions expire, and what a
compaction logs and removes.

Run-level series (one row per sync run or compaction) are tiny by
construction -- one row per scheduled run -- so ordered windows over them are
cheap; everything per version or per row stays a grouped or joined job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.timefmt import copy_name
from snapshelf.operators.versions import (VERSION_KEY, create_rows, dropped_versions, live_versions,
                                          sync_rows)
from snapshelf.sources.schemas import OBJECT_KEY, OBJECT_LOG

#: Minutes between a sync and the compaction that follows it.
COMPACTION_DELAY_MS = 30 * 60 * 1000


def sync_runs(object_log: DataFrame) -> DataFrame:
    """Distinct ids of sync runs (runs with ``CREATE`` or ``REFERENCE`` rows)."""
    return (object_log.filter(F.col("action").isin("CREATE", "REFERENCE"))
                      .select("run_id").distinct())


def retained_runs(object_log: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` newest sync runs, position 1 for the newest.  Compaction
    batches (``DROP`` rows only) do not count."""
    if keep < 1:
        raise ValueError("keep must be at least 1: keeping no run would drop current versions")
    top = sync_runs(object_log).orderBy(F.col("run_id").desc()).limit(keep)
    w = Window.orderBy(F.col("run_id").desc())
    return top.select("run_id", F.row_number().over(w).cast("int").alias("position"))


def _versions(object_log: DataFrame) -> DataFrame:
    return (object_log.filter(F.col("action") == "CREATE")
                      .select(*OBJECT_KEY, "curr_schema_name", "curr_table_version").distinct())


def expired_versions(object_log: DataFrame, keep: int, protected: DataFrame | None = None) -> DataFrame:
    """Versions that no retained run names and that are not yet dropped.

    ``protected`` optionally lists further versions to keep, by
    ``(object_schema, object_name, curr_schema_name, curr_table_version)`` --
    for example those a published run points at.
    """
    retained = retained_runs(object_log, keep).select("run_id")
    used = (object_log.filter(F.col("action").isin("CREATE", "REFERENCE"))
                      .join(retained, "run_id", "left_semi").select(*VERSION_KEY))
    out = (_versions(object_log)
           .join(dropped_versions(object_log).select(*VERSION_KEY), VERSION_KEY, "left_anti")
           .join(used, VERSION_KEY, "left_anti"))
    if protected is not None:
        where = VERSION_KEY + ["curr_schema_name"]
        out = out.join(protected.select(*where), where, "left_anti")
    return out.select(*OBJECT_KEY, "curr_schema_name", "curr_table_version")


def drop_records(object_log: DataFrame, expired: DataFrame, run_id: int, now: dt.datetime) -> DataFrame:
    """One ``DROP`` row per expired version, copied from its ``CREATE`` row with
    the compaction's run id and time, a new request id and no check flag."""
    base = create_rows(object_log).join(expired.select(*VERSION_KEY), VERSION_KEY, "left_semi")
    new_id = F.xxhash64(F.lit("drop"), F.lit(run_id), F.col("object_schema"), F.col("object_name"),
                        F.col("curr_table_version"))
    ts = F.lit(now).cast("timestamp")
    repl = {"run_id": F.lit(run_id).cast("long"), "request_id": new_id, "request_ts": ts,
            "action": F.lit("DROP"), "create_ts": ts, "fingerprint_check": F.lit(None).cast("boolean")}
    return base.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in OBJECT_LOG.names])


def empty_namespaces(object_log: DataFrame, existing_schemas: DataFrame) -> DataFrame:
    """Dated schemas that exist in the store but hold no live version."""
    live = live_versions(object_log).select(F.col("curr_schema_name").alias("object_schema")).distinct()
    return existing_schemas.select("object_schema").distinct().join(live, "object_schema", "left_anti")


def _copy_locations(log_rows: DataFrame) -> DataFrame:
    return log_rows.select(*OBJECT_KEY, "curr_table_version",
                           F.col("curr_schema_name").alias("copy_schema"),
                           copy_name(F.col("object_name"), F.col("curr_table_version")).alias("copy_name"))


def leftover_copies(object_log: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Copies logged as dropped that still exist in the store."""
    dropped = _copy_locations(object_log.filter(F.col("action") == "DROP")).distinct()
    store = target_catalog.select(F.col("object_schema").alias("copy_schema"),
                                  F.col("object_name").alias("copy_name"), "bytes")
    return dropped.join(store, ["copy_schema", "copy_name"], "inner").select(
        *OBJECT_KEY, "curr_table_version", "copy_schema", "copy_name", "bytes")


def orphan_copies(object_log: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Copies in the store that no log row mentions (failed, uncommitted runs)."""
    known = _copy_locations(object_log).select("copy_schema", "copy_name").distinct()
    store = target_catalog.select(F.col("object_schema").alias("copy_schema"),
                                  F.col("object_name").alias("copy_name"), "bytes", "last_altered")
    return store.join(known, ["copy_schema", "copy_name"], "left_anti")


def _indexed_sync_runs(object_log: DataFrame) -> DataFrame:
    w = Window.orderBy("run_id")
    return sync_runs(object_log).select("run_id", F.row_number().over(w).alias("idx"))


def retention_replay(object_log: DataFrame, keep: int = 14,
                     delay_ms: int = COMPACTION_DELAY_MS) -> DataFrame:
    """Replay the sync history, compacting with ``keep`` after every run, and
    return each expired version with the run id of the compaction that
    dropped it (``sync run + delay_ms``).

    A version named by sync runs at indices i1 < i2 < ... expires after the
    first run index i_t followed by ``keep`` runs that do not name it, i.e. at
    index i_t + keep, provided that run exists.
    """
    runs = _indexed_sync_runs(object_log)
    m = runs.agg(F.max("idx").alias("_m"))
    named = (sync_rows(object_log).select(*VERSION_KEY, "run_id").distinct()
             .join(runs, "run_id").select(*VERSION_KEY, "idx"))
    w = Window.partitionBy(*VERSION_KEY).orderBy("idx")
    gaps = named.withColumn("_next", F.lead("idx").over(w))
    ends = (gaps.filter(F.col("_next").isNull() | (F.col("_next") - F.col("idx") > keep))
                .groupBy(*VERSION_KEY).agg((F.min("idx") + keep).alias("_expire_idx")))
    return (ends.crossJoin(F.broadcast(m)).filter(F.col("_expire_idx") <= F.col("_m"))
                .join(runs.select(F.col("idx").alias("_expire_idx"), F.col("run_id").alias("_s")), "_expire_idx")
                .select(*VERSION_KEY, (F.col("_s") + F.lit(delay_ms)).cast("long").alias("drop_run")))


def reclaimable_by_keep(object_log: DataFrame, max_keep: int = 14) -> DataFrame:
    """For keep = 1..max_keep: versions and bytes a compaction would free now.

    A live version survives ``keep`` exactly when the newest sync run naming it
    has position <= keep (1 = newest).  So each version contributes to every
    keep below that position: aggregate by position (one row per sync run at
    most), then one non-equi join against the ``max_keep`` settings.
    """
    spark = object_log.sparkSession
    w = Window.orderBy(F.col("run_id").desc())
    pos = sync_runs(object_log).select("run_id", F.row_number().over(w).alias("_pos"))
    alive = live_versions(object_log).select(*VERSION_KEY, "target_bytes")
    newest_use = (sync_rows(object_log).select(*VERSION_KEY, "run_id").join(pos, "run_id")
                  .groupBy(*VERSION_KEY).agg(F.min("_pos").alias("_min_pos")))
    per_pos = (alive.join(newest_use, VERSION_KEY, "inner")
               .groupBy("_min_pos").agg(F.count(F.lit(1)).alias("_v"), F.sum("target_bytes").alias("_b")))
    keeps = spark.range(1, max_keep + 1).select(F.col("id").cast("int").alias("keep"))
    return (keeps.join(per_pos, F.col("_min_pos") > F.col("keep"), "left")
                 .groupBy("keep").agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("versions"),
                                      F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bytes")))


def live_bytes_by_day(object_log: DataFrame) -> DataFrame:
    """Versions and bytes the store held after each sync and its compaction.

    A version counts at sync S when created at or before S and not dropped by
    the first compaction after S.  Each version is an interval of S: it adds
    its bytes at its creation and removes them at the compaction before the
    one that dropped it (or at its creation, if that is later), so the per-S totals are a running sum over the
    (small) series of run times.
    """
    creates = create_rows(object_log).select(*VERSION_KEY, F.col("run_id").alias("_c"), "target_bytes")
    drops = dropped_versions(object_log)
    comps = object_log.filter(F.col("action") == "DROP").select(F.col("run_id").alias("_d")).distinct()
    wc = Window.orderBy("_d")
    prev_comp = comps.select("_d", F.lag("_d").over(wc).alias("_p"))
    ver = (creates.join(drops, VERSION_KEY, "left")
           .join(prev_comp, F.col("dropped_run") == F.col("_d"), "left"))
    # A version dropped at the first compaction ever is never counted.
    plus = ver.select(F.col("_c").alias("t"), F.col("target_bytes").alias("db"), F.lit(1).alias("dv"))
    minus_src = ver.filter(F.col("dropped_run").isNotNull())
    minus = minus_src.select(F.greatest("_p", "_c").alias("t"), (-F.col("target_bytes")).alias("db"),
                             F.lit(-1).alias("dv"))
    events = (plus.unionByName(minus).groupBy("t")
              .agg(F.sum("db").alias("db"), F.sum("dv").alias("dv"))
              .select("t", F.lit(0).alias("_kind"), "db", "dv", F.lit(None).cast("long").alias("run_id")))
    marks = sync_runs(object_log).select(F.col("run_id").alias("t"), F.lit(1).alias("_kind"),
                                         F.lit(0).cast("long").alias("db"), F.lit(0).cast("long").alias("dv"),
                                         "run_id")
    w = Window.orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    series = events.unionByName(marks).select("run_id", "_kind", F.sum("dv").over(w).alias("versions"),
                                              F.sum("db").over(w).alias("bytes"))
    return series.filter(F.col("_kind") == 1).select("run_id", F.col("versions").cast("long"),
                                                     F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
