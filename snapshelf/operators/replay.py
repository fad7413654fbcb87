"""Replaying retention over the history: how far back a rollback could go
after each day's compaction.

Each sync run i (1-based in run-id order) is restorable on day j for
``i <= j < end_i``, where ``end_i`` is the first day on which either one of
its versions has been dropped, or the newest dropped copy's commit time
reaches the newest commit time among its rows.  Both limits come from small
per-run series (one row per sync run), so the per-day answer is a running
count plus an as-of lookup -- never a pairing of every run with every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.ids import notice_request_id
from snapshelf.functions.ordering import top_per_key
from snapshelf.functions.timefmt import dated_schema, instant_as_wall, wall_as_instant, wall_to_utc
from snapshelf.operators.retention import sync_runs
from snapshelf.operators.versions import VERSION_KEY, create_rows, sync_rows
from snapshelf.sources.notices import split_notices


def _expiry_index(object_log: DataFrame, keep: int, runs: DataFrame, m: DataFrame) -> DataFrame:
    named = (sync_rows(object_log).select(*VERSION_KEY, "run_id").distinct()
             .join(runs, "run_id").select(*VERSION_KEY, "idx"))
    w = Window.partitionBy(*VERSION_KEY).orderBy("idx")
    gaps = named.withColumn("_next", F.lead("idx").over(w))
    ends = (gaps.filter(F.col("_next").isNull() | (F.col("_next") - F.col("idx") > keep))
                .groupBy(*VERSION_KEY).agg((F.min("idx") + keep).alias("_x")))
    return ends.crossJoin(F.broadcast(m)).filter(F.col("_x") <= F.col("_m")).drop("_m")


def _first_following(series: DataFrame, key: str, kind_order: str, value: str) -> DataFrame:
    w = Window.orderBy(key, kind_order, "_tie").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return series.withColumn("_hit", F.first(value, ignorenulls=True).over(w))


def restorable_history(object_log: DataFrame, keep: int = 14) -> DataFrame:
    """Per sync run S of a replay with ``keep`` runs retained: the number of
    restorable runs after S's compaction and the oldest of them."""
    log = object_log.filter(F.col("action").isin("CREATE", "REFERENCE"))
    w = Window.orderBy("run_id")
    runs = sync_runs(log).select("run_id", F.row_number().over(w).alias("idx"))
    m = runs.agg(F.max("idx").alias("_m"))
    expiry = _expiry_index(log, keep, runs, m)

    # Newest commit time among the dropped copies, per day (running max).
    commit = create_rows(log).select(*VERSION_KEY, "target_commit_ts")
    step = (expiry.join(commit, VERSION_KEY).groupBy("_x").agg(F.max("target_commit_ts").alias("_mt")))
    days = runs.join(step, runs.idx == step._x, "left").select("idx", "_mt")
    run_max = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    cutoff = days.select("idx", F.max("_mt").over(run_max).alias("_cut"))

    # Per run: first day a version of it is dropped, and its newest commit.
    rows = sync_rows(log).join(runs, "run_id")
    first_drop = (rows.select("idx", *VERSION_KEY).join(expiry, VERSION_KEY)
                      .groupBy("idx").agg(F.min("_x").alias("_e")))
    newest = rows.groupBy("idx").agg(F.max("target_commit_ts").alias("_t"))

    # First day whose cut-off reaches the run's newest commit (as-of lookup).
    q = newest.select(F.col("_t").alias("_k"), F.lit(0).alias("_kind"), F.col("idx").alias("_tie"),
                      F.col("idx").alias("_run"), F.lit(None).cast("long").alias("_day"))
    d = cutoff.filter(F.col("_cut").isNotNull()).select(
        F.col("_cut").alias("_k"), F.lit(1).alias("_kind"), F.col("idx").alias("_tie"),
        F.lit(None).cast("long").alias("_run"), F.col("idx").cast("long").alias("_day"))
    hit = _first_following(q.unionByName(d), "_k", "_kind", "_day").filter(F.col("_kind") == 0)
    bound = hit.select(F.col("_run").alias("idx"), F.col("_hit").alias("_b"))

    inf = F.col("_m") + 1
    ends = (runs.join(first_drop, "idx", "left").join(bound, "idx", "left").crossJoin(F.broadcast(m))
                .select("idx", F.least(F.coalesce("_e", inf), F.coalesce("_b", inf)).alias("_end")))
    live = ends.filter(F.col("_end") > F.col("idx"))

    # Running count of live intervals per day.
    ev = (live.select(F.col("idx").alias("_d"), F.lit(1).alias("_dv"))
              .unionByName(live.select(F.col("_end").alias("_d"), F.lit(-1).alias("_dv")))
              .groupBy("_d").agg(F.sum("_dv").alias("_dv")))
    counts = (runs.join(ev, runs.idx == ev._d, "left")
                  .select("idx", "run_id", F.sum(F.coalesce("_dv", F.lit(0))).over(run_max).alias("restorable")))

    # Oldest: smallest run index whose interval ends after the day.
    gmin = Window.orderBy(F.col("_end").desc()).rangeBetween(Window.unboundedPreceding, 0)
    g = live.select("_end", F.min("idx").over(gmin).alias("_g")).distinct()
    q2 = runs.select(F.col("idx").alias("_k"), F.lit(1).alias("_kind"), F.col("idx").alias("_tie"),
                     F.col("idx").alias("_day"), F.lit(None).cast("long").alias("_g"))
    d2 = g.select(F.col("_end").alias("_k"), F.lit(0).alias("_kind"), F.lit(0).alias("_tie"),
                  F.lit(None).cast("long").alias("_day"), F.col("_g").cast("long"))
    w2 = Window.orderBy("_k", "_kind", "_tie").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    oldest = (q2.unionByName(d2).withColumn("_o", F.first("_g", ignorenulls=True).over(w2))
                .filter(F.col("_kind") == 1)
                .select(F.col("_day").alias("idx"), F.when(F.col("_o") <= F.col("_day"), F.col("_o")).alias("_oi")))
    oldest_run = oldest.join(runs.select(F.col("idx").alias("_oi"), F.col("run_id").alias("oldest")), "_oi", "left")
    return (counts.join(oldest_run, "idx", "left")
                  .select("run_id", F.col("restorable").cast("long"), F.col("oldest").cast("long")))


def feed_replay(notices: DataFrame, catalog: DataFrame, zone: str, schema: str,
                sync_hour_utc: int = 6) -> DataFrame:
    """Version history of listed feed objects rebuilt from notifications
    alone, as a daily feed-driven sync at ``sync_hour_utc`` would make it.

    A notice is seen by the first sync at or after it was notified (its
    ingestion time when the notification time is missing).  Each sync copies
    an object when its newest notice seen that day (feed ranking) is newer
    than every notice copied before; older late arrivals copy nothing, as the
    incremental sync skips them.  Versions count the copies per object.
    """
    listed = catalog.filter(F.col("object_schema") == schema).select(F.col("object_name").alias("view_name")).distinct()
    valid, _ = split_notices(notices)
    rows = valid.join(listed, "view_name", "left_semi")
    seen_at = F.coalesce(wall_to_utc(F.col("notification_dt"), zone), wall_to_utc(F.col("ingestion_dt"), zone))
    # Day arithmetic on the UTC wall clock, independent of the session zone.
    shifted = instant_as_wall(seen_at) - F.expr(f"INTERVAL {sync_hour_utc} HOURS")
    day0 = F.date_trunc("day", shifted).cast("timestamp_ntz")
    sync_wall = (F.when(shifted == day0, day0).otherwise(day0 + F.expr("INTERVAL 1 DAY"))
                 + F.expr(f"INTERVAL {sync_hour_utc} HOURS"))
    sync_at = wall_as_instant(sync_wall)
    tagged = rows.withColumn("_sync", sync_at)
    counts = tagged.groupBy("view_name", "_sync").agg(F.count(F.lit(1)).alias("notices"))
    top = top_per_key(tagged, ["view_name", "_sync"],
                      [F.col("ingestion_dt"), F.col("notification_dt"), F.col("delivery_version")])
    ranked = top.join(counts, ["view_name", "_sync"]).withColumn(
        "_k", F.struct("ingestion_dt", "notification_dt", "delivery_version"))
    w = Window.partitionBy("view_name").orderBy("_sync").rowsBetween(Window.unboundedPreceding, -1)
    kept = ranked.withColumn("_prev", F.max("_k").over(w)).filter(F.col("_prev").isNull() | (F.col("_k") > F.col("_prev")))
    wv = Window.partitionBy("view_name").orderBy("_sync")
    req_ts = wall_to_utc(F.col("ingestion_dt"), zone)
    return kept.select(F.lit(schema).alias("object_schema"), F.col("view_name").alias("object_name"),
                       F.row_number().over(wv).cast("int").alias("table_version"),
                       (F.unix_millis("_sync")).alias("run_id"),
                       notice_request_id().alias("request_id"), req_ts.alias("request_ts"),
                       dated_schema(F.lit(schema), req_ts).alias("curr_schema_name"), "notices")
