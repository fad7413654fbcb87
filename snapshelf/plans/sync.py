"""Sync: copy the objects that changed into new versions and log the run.

A full sync profiles every source object (one grouped digest over the long
source table), compares it with the digest of each object's latest version,
copies what differs and logs ``CREATE`` rows for the copies and
``REFERENCE`` rows for every other known object.  A feed-driven sync copies
the objects with new notifications and compares nothing.  Both commit the
run's rows in one write, then compact.

Only the list of objects to copy reaches the driver; payload rows never do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.functions.fingerprint import empty_digest, grouped_fingerprint
from snapshelf.operators.content import content_columns, object_digests
from snapshelf.operators.feeds import checked_feed, feed_latest, requests_full, requests_incremental
from snapshelf.operators.versions import (changed_objects, create_rows_for, latest_versions,
                                          reference_rows)
from snapshelf.functions.timefmt import dated_schema
from snapshelf.plans.compact import compact
from snapshelf.plans.store import SnapshotStore, copy_targets, file_shares
from snapshelf.sources.schemas import OBJECT_KEY
from snapshelf.sources.tables import user_objects


@dataclass(frozen=True)
class SyncSettings:
    """How a store follows its source.

    ``feed_schema``: schema whose objects are driven by the provider's change
    feed.  ``zone``: provider wall clock of notification times.  ``keep``: sync
    runs retained by the compaction after each sync.
    """

    database: str = "SHARED_DB"
    feed_schema: str | None = "FEED_GENERAL"
    zone: str = "US/Eastern"
    keep: int = 14


class SyncInterrupted(RuntimeError):
    """Raised by a hook to stop a sync between its copies and its commit."""


#: Marks logged digests that this library computed; later syncs need not read those versions again.
OWN_DIGEST = "rows:"


def _stored_digests(store: SnapshotStore, object_log: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Digests of the latest stored version of every object with a logged digest.

    Digests cover the names and types of the columns, so a version with other
    columns than the source counts as changed.  Versions whose digest another
    tool logged are read and digested anew.
    """
    latest = latest_versions(object_log)
    own = F.col("target_fingerprint").startswith(OWN_DIGEST)
    known = latest.filter(own).select(*OBJECT_KEY, F.col("curr_table_version").alias("table_version"),
                                      F.substring("target_fingerprint", len(OWN_DIGEST) + 1, 1000).alias("fingerprint"))
    rest = latest.filter(~own).select(*OBJECT_KEY, "curr_schema_name", "curr_table_version").collect()
    rows = store.read_versions([(r[0], r[1], r[2], int(r[3])) for r in rest])
    if rows is None:
        return known
    rows = rows.drop("_file", "_file_size")
    cols = [c for c in content_columns(source_rows) if c in rows.columns]
    cols += [c for c in content_columns(rows) if c not in cols]
    read = grouped_fingerprint(rows, OBJECT_KEY + ["table_version"], cols)
    return known.unionByName(read.select(*known.columns))


def _copy_profile(store: SnapshotStore, plan: list, source_rows: DataFrame, fingerprint: bool) -> DataFrame:
    """Read the new copies back: rows, bytes and (optionally) digest of each."""
    spark = store.spark
    rows = store.read_versions([(p["object_schema"], p["object_name"], p["curr_schema_name"],
                                 int(p["curr_table_version"])) for p in plan])
    schema = "object_schema string, object_name string, target_row_count long, target_bytes long, target_fingerprint string"
    if rows is None:
        return spark.createDataFrame([], schema)
    cols = content_columns(source_rows)
    files = file_shares(rows, OBJECT_KEY).select(*OBJECT_KEY, F.col("bytes").alias("target_bytes"))
    prof = grouped_fingerprint(rows.select(*cols), OBJECT_KEY, cols, "target_row_count", "target_fingerprint")
    if not fingerprint:
        prof = prof.withColumn("target_fingerprint", F.lit(None).cast("string"))
    return prof.join(files, OBJECT_KEY, "left")


def _run(store: SnapshotStore, method: str, body: Callable[[int], DataFrame], message: str) -> DataFrame:
    """Log ``BEGIN``, run, then log ``END`` -- or ``FAILURE`` and re-raise."""
    session = store.new_id()
    store.log_call(method, "BEGIN", message, session)
    try:
        out = body(session)
    except BaseException as exc:
        store.log_call(method, "FAILURE", f"{message}\n{type(exc).__name__}: {exc}", session)
        raise
    store.log_call(method, "END", message, session)
    return out


PLAN_SCHEMA = ("object_schema string, object_name string, request_id long, request_ts timestamp, "
               "prev_schema_name string, prev_table_version int, curr_schema_name string, "
               "curr_table_version int, source_row_count long, source_fingerprint string")


def execute_copies(store: SnapshotStore, planned: DataFrame, source_rows: DataFrame, catalog: DataFrame,
                   run_id: int, run_ts: dt.datetime, on_copied: Callable[[list], None] | None,
                   feed_mode: bool) -> DataFrame:
    """Write the planned copies, profile them and commit the run.  Returns
    the committed rows of the run (empty when nothing was planned).

    ``planned`` is evaluated exactly once: its rows (one per object to copy)
    are collected and every later step uses a small frame rebuilt from that
    list, so the profiling of the source is never repeated.
    """
    spark = store.spark
    plan = planned.select(*[c.split()[0] for c in PLAN_SCHEMA.split(", ")]).collect()
    if not plan:
        return store.object_log().limit(0)
    plan_df = spark.createDataFrame(plan, PLAN_SCHEMA)
    log = store.version_log()
    write_copies(store, plan, source_rows, log)
    if on_copied is not None:
        on_copied(plan)
    prof = _copy_profile(store, plan, source_rows, fingerprint=not feed_mode)
    return commit_copies(store, plan_df, prof, source_rows, catalog, log, run_id, run_ts, feed_mode)


def write_copies(store: SnapshotStore, plan: list, source_rows: DataFrame, log: DataFrame) -> None:
    """Write the rows of the planned copies, never over a version that ``log`` names."""
    targets = copy_targets(store.spark, [(p["object_schema"], p["object_name"], p["curr_schema_name"], p["curr_table_version"]) for p in plan])
    logged = (log.filter(F.col("action") == "CREATE")
                 .join(F.broadcast(targets),
                       OBJECT_KEY + ["curr_schema_name", "curr_table_version"], "left_semi").limit(1).collect())
    if logged:
        raise RuntimeError(f"refusing to overwrite logged version {logged[0]['curr_schema_name']}."
                           f"{logged[0]['object_name']}")
    store.write_versions(source_rows, targets)           # replaces unlogged copies that a stopped attempt left


def commit_copies(store: SnapshotStore, plan_df: DataFrame, prof: DataFrame, source_rows: DataFrame, catalog: DataFrame,
                  log: DataFrame, run_id: int, run_ts: dt.datetime, feed_mode: bool) -> DataFrame:
    """Commit a run of written copies, with the profile of each, and return its log rows."""
    cat = user_objects(catalog).select(*OBJECT_KEY, F.col("last_altered").alias("source_commit_ts"),
                                       F.col("bytes").alias("source_bytes"))
    full = plan_df.join(cat, OBJECT_KEY, "left").join(prof, OBJECT_KEY, "left")
    if feed_mode:
        # No content profile in feed mode: the rows copied are the rows read.
        full = full.withColumn("source_row_count", F.col("target_row_count"))
    else:
        empty = empty_digest(source_rows.schema, content_columns(source_rows))
        full = full.withColumns({c: F.concat(F.lit(OWN_DIGEST), F.coalesce(c, empty))
                                 for c in ("source_fingerprint", "target_fingerprint")})
    full = (full.withColumn("target_commit_ts", F.lit(run_ts).cast("timestamp"))
                .withColumn("fingerprint_check", F.lit(not feed_mode))
                .withColumn("source_row_count", F.coalesce("source_row_count", F.lit(0)).cast("long"))
                .withColumn("target_row_count", F.coalesce("target_row_count", F.lit(0)).cast("long"))
                .withColumn("target_bytes", F.coalesce("target_bytes", F.lit(0)).cast("long")))
    created = create_rows_for(full, run_id, run_ts)
    refs = reference_rows(log, plan_df, run_id, run_ts)
    store.commit_run(created.unionByName(refs), run_id)
    return store.object_log().filter(F.col("run_id") == run_id)


def _plan(selected: DataFrame, object_log: DataFrame) -> DataFrame:
    """Next location of each selected request: version latest + 1 in the
    schema dated by the request time."""
    latest = latest_versions(object_log).select(
        *OBJECT_KEY, F.col("curr_schema_name").alias("prev_schema_name"),
        F.col("curr_table_version").alias("prev_table_version"))
    return (selected.select(*OBJECT_KEY, "request_id", "request_ts")
            .join(latest, OBJECT_KEY, "left")
            .select(*OBJECT_KEY, "request_id", "request_ts", "prev_schema_name", "prev_table_version",
                    dated_schema(F.col("object_schema"), F.col("request_ts")).alias("curr_schema_name"),
                    F.coalesce(F.col("prev_table_version") + 1, F.lit(1)).cast("int").alias("curr_table_version")))


def sync_full(spark: SparkSession, store: SnapshotStore, catalog: DataFrame, source_rows: DataFrame,
              run_ts: dt.datetime, run_id: int | None = None, settings: SyncSettings = SyncSettings(),
              on_copied: Callable[[list], None] | None = None, compact_after: bool = True) -> DataFrame:
    """One full sync: copy every object whose content differs from its latest
    stored version, commit the run, then compact.  Returns the run's log rows
    (none when nothing changed: such a run gets no id)."""
    rid = run_id if run_id is not None else store.next_run_id(run_ts)

    def body(_session: int) -> DataFrame:
        log = store.version_log()
        cols = content_columns(source_rows)
        src = object_digests(source_rows)
        stored = _stored_digests(store, log, source_rows)
        changed = changed_objects(catalog, src, stored, log, empty_digest(source_rows.schema, cols),
                                  positions=False)
        requests = requests_full(catalog, run_ts)
        profile = src.select(*OBJECT_KEY, F.col("row_count").alias("source_row_count"),
                             F.col("fingerprint").alias("source_fingerprint"))
        planned = (_plan(changed.join(requests, OBJECT_KEY, "inner"), log).join(profile, OBJECT_KEY, "left")
                   .withColumn("source_fingerprint", F.coalesce("source_fingerprint", empty_digest(source_rows.schema, cols))))
        return execute_copies(store, planned, source_rows, catalog, rid, run_ts,
                              on_copied, feed_mode=False)

    out = _run(store, "SYNC", body, f"call SYNC run {rid}")
    if compact_after and out.limit(1).count():
        compact(spark, store, settings.keep, now=run_ts)
    return out


def select_feed_requests(feed: DataFrame, catalog: DataFrame, object_log: DataFrame, use_watermark: bool = True) -> DataFrame:
    """Feed requests to act on: those not yet logged (and newer than the log's high-water mark
    unless switched off), for objects the catalog lists exactly."""
    reqs = requests_incremental(feed, object_log, use_watermark)
    return reqs.join(user_objects(catalog).select(*OBJECT_KEY), OBJECT_KEY, "left_semi")


def sync_from_feed(spark: SparkSession, store: SnapshotStore, catalog: DataFrame, source_rows: DataFrame, feed: DataFrame,
                   run_ts: dt.datetime, run_id: int | None = None, settings: SyncSettings = SyncSettings(),
                   use_watermark: bool = True, compact_after: bool = True) -> DataFrame:
    """One sync driven by a change feed: copy the objects it requests, without comparing
    content; commit the run, then compact.

    ``feed`` is any relation that :func:`checked_feed` accepts, such as ``feed_from_catalog``, which
    requests an object whenever its last-change time is new.  A replayed feed copies
    nothing because its request ids are already logged.
    """
    rid = run_id if run_id is not None else store.next_run_id(run_ts)

    def body(_session: int) -> DataFrame:
        log = store.object_log()
        reqs = select_feed_requests(checked_feed(feed), catalog, log, use_watermark)
        planned = (_plan(reqs, log).withColumn("source_row_count", F.lit(None).cast("long"))
                   .withColumn("source_fingerprint", F.lit(None).cast("string")))
        return execute_copies(store, planned, source_rows, catalog, rid, run_ts,
                              None, feed_mode=True)

    out = _run(store, "SYNC", body, f"call SYNC feed run {rid}")
    if compact_after and out.limit(1).count():
        compact(spark, store, settings.keep, now=run_ts)
    return out


def sync_feed(spark: SparkSession, store: SnapshotStore, catalog: DataFrame, source_rows: DataFrame,
              notices: DataFrame, start: dt.datetime | None, run_ts: dt.datetime, run_id: int | None = None,
              settings: SyncSettings = SyncSettings(), use_watermark: bool = True,
              compact_after: bool = True) -> DataFrame:
    """:func:`sync_from_feed` with the newest notification of each object since ``start`` as its feed."""
    feed = feed_latest(notices, start, settings.zone, settings.feed_schema)
    return sync_from_feed(spark, store, catalog, source_rows, feed, run_ts, run_id, settings, use_watermark, compact_after)


def snapshot_copy(store: SnapshotStore, rows: DataFrame, schema: str, name: str, version: int,
                  run_ts: dt.datetime) -> DataFrame:
    """Materialise one whole object as version ``version`` at its dated
    location and return what the new version holds.  A logged version is
    never overwritten; an unlogged copy at that location is replaced."""
    target = store.spark.createDataFrame([(schema, name, version, run_ts)],
                                         "object_schema string, object_name string, curr_table_version int, ts timestamp")
    target = target.select(*OBJECT_KEY, dated_schema(F.col("object_schema"), F.col("ts")).alias("curr_schema_name"),
                           "curr_table_version")
    t = target.collect()[0]
    logged = (store.object_log().filter((F.col("object_schema") == schema) & (F.col("object_name") == name)
                                        & (F.col("curr_table_version") == version)).limit(1).collect())
    if logged:
        raise RuntimeError(f"version {version} of {schema}.{name} is logged and immutable")
    mine = rows.filter((F.col("object_schema") == schema) & (F.col("object_name") == name))
    store.replace_unlogged([(t["curr_schema_name"], f"{name}_{version:06d}")])
    store.write_versions(mine, copy_targets(store.spark, [(schema, name, t["curr_schema_name"], version)]))
    payload = [c for c in rows.schema.fields if c.name not in OBJECT_KEY]
    back = store.read_version(t["curr_schema_name"], f"{name}_{version:06d}", T.StructType(payload))
    return back.select(F.lit(schema).alias("object_schema"), F.lit(name).alias("object_name"), *back.columns)
