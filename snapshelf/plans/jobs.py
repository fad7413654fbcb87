"""Jobs over a folder of input tables: each takes ``(spark, root)``, reads the
relations it needs from ``<root>/<name>.parquet`` and returns a DataFrame.

The folder holds the source listing and content (``source_catalog``,
``source_rows``), the store's state (``object_log``, ``stored_rows``,
``target_catalog``, ``published_views``), the run log and the partitions a
sync expected (``run_log``, ``due_partitions``) and the provider's
notifications (``change_notices``).  Parameters that a deployment fixes --
run time, retention, provider zone, feed schema -- come from
:data:`DEPLOYMENT`; report parameters are keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.fingerprint import table_fingerprint as _table_fingerprint
from snapshelf.operators import (audit, buckets, content, feeds, models, notices, replay, reports, retention,
                                 timetravel, versions)
from snapshelf.plans import sync
from snapshelf.plans.history import RowHistory
from snapshelf.plans.log_summary import LogSummary
from snapshelf.plans.store import SnapshotStore, new_work_dir
from snapshelf.plans.sync_tables import sync_tables
from snapshelf.sources import notices as loader
from snapshelf.sources.schemas import OBJECT_KEY
from snapshelf.sources.tables import read_table, table_path, user_objects

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Deployment:
    """Fixed parameters of one deployment of daily syncs."""

    database: str = "SHARED_DB"
    feed_schema: str = "FEED_GENERAL"
    zone: str = "US/Eastern"
    run_ts: dt.datetime = dt.datetime(2026, 11, 19, 6, 0, tzinfo=UTC)
    run_id: int = 1795068000000
    compaction_run_id: int = 1795069800000
    compaction_ts: dt.datetime = dt.datetime(2026, 11, 19, 6, 30, tzinfo=UTC)
    feed_start: dt.datetime = dt.datetime(2026, 11, 9, 0, 0)
    keep: int = 14
    compaction_keep: int = 7
    consumer_namespace: str = "CONSUMER_DB"


DEPLOYMENT = Deployment()


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# -- requests and feeds ------------------------------------------------------
def requests_full(spark, root):
    """One request per source object, fingerprinting on (full sync)."""
    return feeds.requests_full(_t(spark, root, "source_catalog"), DEPLOYMENT.run_ts)


def feed_from_catalog(spark, root):
    """The catalog as a change feed keyed by last-change time."""
    return feeds.feed_from_catalog(_t(spark, root, "source_catalog"), DEPLOYMENT.run_ts)


def feed_latest(spark, root):
    """Newest notification per feed object since the feed start, in UTC."""
    return feeds.feed_latest(_t(spark, root, "change_notices"), DEPLOYMENT.feed_start, DEPLOYMENT.zone,
                             DEPLOYMENT.feed_schema)


def feed_bootstrap(spark, root):
    """First load: newest notification before the start per listed feed object."""
    return feeds.feed_bootstrap(_t(spark, root, "change_notices"), _t(spark, root, "source_catalog"),
                                DEPLOYMENT.feed_start, DEPLOYMENT.zone, DEPLOYMENT.feed_schema)


def requests_incremental(spark, root):
    """Feed requests newer than the log's high-water mark and not yet logged."""
    return feeds.requests_incremental(feed_latest(spark, root), _t(spark, root, "object_log"))


def late_notices(spark, root):
    """Notices the incremental sync skips because they arrived late."""
    return notices.late_notices(_t(spark, root, "change_notices"), _t(spark, root, "object_log"), DEPLOYMENT.zone)


def repeated_notices(spark, root):
    return notices.repeated_notices(_t(spark, root, "change_notices"))


def notice_lag_stats(spark, root):
    return notices.notice_lag_stats(_t(spark, root, "change_notices"))


def notice_lag_quantiles(spark, root):
    return notices.notice_lag_quantiles(_t(spark, root, "change_notices"))


def notice_daily_volume(spark, root):
    return notices.notice_daily_volume(_t(spark, root, "change_notices"))


# -- content -----------------------------------------------------------------
def catalog_inventory(spark, root):
    return content.catalog_inventory(_t(spark, root, "source_catalog"), _t(spark, root, "source_rows"))


def table_fingerprint(spark, root):
    """Digest and row count of the whole source content table."""
    return _table_fingerprint(_t(spark, root, "source_rows"))


def object_fingerprints(spark, root):
    return content.object_fingerprints(_t(spark, root, "source_rows"), _t(spark, root, "stored_rows"))


def target_profile(spark, root):
    return content.target_profile(_t(spark, root, "stored_rows"))


def source_profile(spark, root):
    return content.source_profile(_t(spark, root, "source_catalog"), _t(spark, root, "source_rows"),
                                  DEPLOYMENT.database, [DEPLOYMENT.feed_schema])


def row_diff(spark, root):
    return content.row_diff(_t(spark, root, "source_rows"), _t(spark, root, "stored_rows").drop("table_version"))


def object_change_summary(spark, root):
    return content.object_change_summary(_t(spark, root, "source_rows"), _t(spark, root, "stored_rows"))


def column_changes(spark, root):
    """Per object and column, blank values on both sides and values revised since the last copy."""
    return content.column_changes(_t(spark, root, "source_rows"), content.latest_rows(_t(spark, root, "stored_rows")), "row_key")


def approx_distinct_rows(spark, root):
    return content.approx_distinct_rows(_t(spark, root, "source_rows"))


# -- versions ----------------------------------------------------------------
def latest_versions(spark, root):
    return versions.latest_versions(_t(spark, root, "object_log"))


def _source_and_stored_digests(spark, root):
    src_rows = _t(spark, root, "source_rows")
    stored = _t(spark, root, "stored_rows")
    src = content.object_digests(src_rows)
    tgt = content.target_profile(stored)
    empty = versions.empty_fingerprint_like(src_rows, content.content_columns(src_rows))
    return src, tgt, empty


def changed_objects(spark, root):
    """Source objects a full sync must copy, with the reason, largest first."""
    src, tgt, empty = _source_and_stored_digests(spark, root)
    return versions.changed_objects(_t(spark, root, "source_catalog"), src, tgt, _t(spark, root, "object_log"), empty)


def fingerprint_drift(spark, root):
    """Objects whose content changed although the catalog says they did not."""
    src, tgt, empty = _source_and_stored_digests(spark, root)
    return versions.fingerprint_drift(_t(spark, root, "source_catalog"), src, tgt, _t(spark, root, "object_log"),
                                      empty)


def next_versions(spark, root):
    return versions.next_versions(feed_latest(spark, root), user_objects(_t(spark, root, "source_catalog")),
                                  _t(spark, root, "object_log"))


def run_manifest(spark, root):
    """Log rows of the next full sync run, committed to a fresh store in one write and read back."""
    log = _t(spark, root, "object_log")
    catalog = _t(spark, root, "source_catalog")
    changed = changed_objects(spark, root)
    requests = feeds.requests_full(catalog, DEPLOYMENT.run_ts)
    plan = versions.plan_copies(changed, requests, log, DEPLOYMENT.run_ts)
    store = SnapshotStore(spark, new_work_dir(spark, "manifest"))
    store.commit_run(versions.run_manifest(log, plan, DEPLOYMENT.run_id, DEPLOYMENT.run_ts), DEPLOYMENT.run_id)
    return store.object_log().select("run_id", "object_schema", "object_name", "action", "request_id", "prev_schema_name",
                       "prev_table_version", "curr_schema_name", "curr_table_version")


def balanced_buckets(spark, root):
    return buckets.balanced_buckets(user_objects(_t(spark, root, "source_catalog")))


def fixed_batches(spark, root):
    return buckets.fixed_batches(user_objects(_t(spark, root, "source_catalog")))


# -- retention ---------------------------------------------------------------
def retained_runs(spark, root):
    return retention.retained_runs(_t(spark, root, "object_log"), DEPLOYMENT.keep)


def expired_versions(spark, root):
    return retention.expired_versions(_t(spark, root, "object_log"), DEPLOYMENT.compaction_keep)


def drop_records(spark, root):
    log = _t(spark, root, "object_log")
    expired = retention.expired_versions(log, DEPLOYMENT.compaction_keep)
    rows = retention.drop_records(log, expired, DEPLOYMENT.compaction_run_id, DEPLOYMENT.compaction_ts)
    return rows.select("run_id", "request_id", "request_ts", "object_schema", "object_name", "prev_schema_name",
                       "prev_table_version", "curr_schema_name", "curr_table_version", "source_fingerprint",
                       "target_fingerprint", "source_row_count", "target_row_count", "target_bytes", "action",
                       "create_ts", "fingerprint_check")


def empty_namespaces(spark, root):
    return retention.empty_namespaces(_t(spark, root, "object_log"), _t(spark, root, "target_catalog"))


def leftover_copies(spark, root):
    return retention.leftover_copies(_t(spark, root, "object_log"), _t(spark, root, "target_catalog"))


def orphan_copies(spark, root):
    return retention.orphan_copies(_t(spark, root, "object_log"), _t(spark, root, "target_catalog"))


def retention_replay(spark, root):
    return retention.retention_replay(_t(spark, root, "object_log"), DEPLOYMENT.keep)


def reclaimable_by_keep(spark, root):
    return retention.reclaimable_by_keep(_t(spark, root, "object_log"), DEPLOYMENT.keep)


def live_bytes_by_day(spark, root):
    return retention.live_bytes_by_day(_t(spark, root, "object_log"))


def restorable_history(spark, root):
    return replay.restorable_history(_t(spark, root, "object_log"), DEPLOYMENT.keep)


# -- time travel and publishing ----------------------------------------------
def restorable_runs(spark, root):
    return timetravel.restorable_runs(_t(spark, root, "object_log"))


def manifest_at(spark, root, run: int = -1):
    return timetravel.manifest_at(_t(spark, root, "object_log"), run)


def manifest_diff(spark, root, run_a: int = 1794722400000):
    return timetravel.manifest_diff(_t(spark, root, "object_log"), run_a)


def manifest_as_of_time(spark, root, at: dt.datetime = dt.datetime(2026, 10, 15, 12, 0, tzinfo=UTC)):
    return timetravel.manifest_as_of_time(_t(spark, root, "object_log"), at)


def version_lineage(spark, root):
    return timetravel.version_lineage(_t(spark, root, "object_log"))


def published_staleness(spark, root):
    return timetravel.published_staleness(_t(spark, root, "published_views"), _t(spark, root, "object_log"))


def published_mismatch(spark, root):
    return timetravel.published_mismatch(_t(spark, root, "published_views"), _t(spark, root, "object_log"))


def read_as_of(spark, root, schema: str = "MARKETS", name: str = "TRADES_TICK", run: int = 0):
    return timetravel.read_rows_as_of(_t(spark, root, "stored_rows"), _t(spark, root, "object_log"),
                                      schema, name, run)


# -- audits and reports --------------------------------------------------------
def job_status(spark, root):
    return audit.job_status(_t(spark, root, "due_partitions"), _t(spark, root, "run_log"))


def job_status_begin(spark, root):
    return audit.job_status_begin(_t(spark, root, "due_partitions"), _t(spark, root, "run_log"))


def call_durations(spark, root):
    return audit.call_durations(_t(spark, root, "run_log"))


def failure_summary(spark, root):
    return audit.failure_summary(_t(spark, root, "run_log"))


def missing_objects(spark, root):
    return audit.missing_objects(_t(spark, root, "source_catalog"), _t(spark, root, "object_log"),
                                 _t(spark, root, "published_views"))


def run_log_search(spark, root, text: str = "trades_tick"):
    return audit.run_log_search(_t(spark, root, "run_log"), text)


def object_history(spark, root, prefix: str = "fx_rates"):
    return audit.object_history(_t(spark, root, "object_log"), prefix)


def carried_forward_objects(spark, root):
    return audit.carried_forward_objects(_t(spark, root, "object_log"), _t(spark, root, "source_catalog"))


def duplicate_log_rows(spark, root):
    return audit.duplicate_log_rows(_t(spark, root, "object_log"))


def verify_copies(spark, root):
    return audit.verify_copies(_t(spark, root, "object_log"))


def run_summary(spark, root):
    return reports.run_summary(_t(spark, root, "object_log"))


def change_frequency(spark, root):
    return reports.change_frequency(_t(spark, root, "object_log"))


def top_churn_objects(spark, root):
    return reports.top_churn_objects(_t(spark, root, "object_log"))


def schema_daily_changes(spark, root):
    return reports.schema_daily_changes(_t(spark, root, "object_log"))


def storage_by_namespace(spark, root):
    return reports.storage_by_namespace(_t(spark, root, "object_log"))


def object_growth(spark, root):
    return reports.object_growth(_t(spark, root, "object_log"))





def feed_replay(spark, root):
    """Daily feed-driven version history rebuilt from the notifications."""
    return replay.feed_replay(_t(spark, root, "change_notices"), _t(spark, root, "source_catalog"), DEPLOYMENT.zone,
               DEPLOYMENT.feed_schema)


def next_change_forecast(spark, root):
    """Chance and expected bytes of each object's copy in the next sync."""
    return models.next_change_forecast(_t(spark, root, "object_log"), _t(spark, root, "source_catalog"))


def copy_duration_model(spark, root):
    """Learned seconds per object, per gigabyte and per million rows copied."""
    return models.copy_duration_model(_t(spark, root, "run_log"), _t(spark, root, "due_partitions"), _t(spark, root, "object_log"))


def snapshot_copy(spark, root, schema: str = "MARKETS", name: str = "TRADES_TICK", version: int = 61):
    """Copy one whole source object as a new version in a fresh store under
    the checkpoint root, and return what the version holds."""
    store = SnapshotStore(spark, new_work_dir(spark, "store"))
    return sync.snapshot_copy(store, _t(spark, root, "source_rows"), schema, name, version, DEPLOYMENT.run_ts)


def load_change_notices(spark, root):
    """Load the delivered notices into a fresh feed table, twice: the second
    load adds nothing.  Returns the table."""
    work = new_work_dir(spark, "feed")
    path = table_path(root, "change_notices")
    loader.load_change_notices(spark, path, f"{work}/feed", f"{work}/quarantine")
    return loader.load_change_notices(spark, path, f"{work}/feed", f"{work}/quarantine")


def row_history(spark, root):
    """History of all rows: the latest stored version of each object, then the source as the next one.

    A listed object gets a new version even if it has no rows now; others keep their last one.
    """
    stored, source = _t(spark, root, "stored_rows"), _t(spark, root, "source_rows")
    latest = stored.groupBy(*OBJECT_KEY).agg(F.max("table_version").alias("table_version"))
    history = RowHistory(spark, new_work_dir(spark, "history"), source.drop(*OBJECT_KEY).schema)
    history.add(content.latest_rows(stored), latest)
    known = history.versions().withColumnRenamed("table_version", "last")
    listed = user_objects(_t(spark, root, "source_catalog")).select(*OBJECT_KEY).distinct()
    following = listed.join(known, OBJECT_KEY, "left").select(*OBJECT_KEY, (F.coalesce("last", F.lit(0)) + 1).alias("table_version")).toArrow()
    for _ in range(2):                                   # the second time nothing is new
        history.add(source, spark.createDataFrame(following))
    return history.read()


def log_checkpoint(spark, root):
    """Summary of the object log: made of all runs but the newest week's, then extended by those.

    Returns each version's spans of sync runs; extending once more must find nothing new.
    """
    log = _t(spark, root, "object_log")
    summary = LogSummary(spark, new_work_dir(spark, "log"))
    week_ago = DEPLOYMENT.run_id - 7 * 86_400_000
    summary.extend(log.filter(F.col("run_id") < week_ago))
    summary.extend(log)
    if summary.extend(log):
        raise RuntimeError("runs were added to the summary twice")
    return summary.spans()


#: Tables of the shared source kept one table per object.
SHARED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def sync_shared_tables(spark, root, schema: str = "TPCH"):
    """First full sync of the folder's shared tables, one table per object,
    into a fresh store, then a repeat over the unchanged tables, which must
    copy nothing.  Returns the first run's log rows."""
    store = SnapshotStore(spark, new_work_dir(spark, "tables"))
    tables = {(schema, t): _t(spark, root, t) for t in SHARED_TABLES}
    settings = sync.SyncSettings(database=DEPLOYMENT.database, feed_schema=None, keep=DEPLOYMENT.keep)
    first = sync_tables(spark, store, tables, DEPLOYMENT.run_ts, settings=settings)
    again = sync_tables(spark, store, tables, DEPLOYMENT.run_ts + dt.timedelta(days=1), settings=settings)
    if again.limit(1).count():
        raise RuntimeError("a repeated sync of unchanged tables copied something")
    return first.select("run_id", "object_schema", "object_name", "action", "curr_schema_name", "curr_table_version",
                        "source_row_count", "target_row_count", "source_fingerprint", "target_fingerprint",
                        "target_bytes")


#: Tables that each exist at two times, those that stay the same, and one that only the first or second time has.
CHANGING = ("fund_holdings", "port_calls", "grade_scale")
STEADY = ("customer", "orders", "lineitem", "events", "documents", "embeddings", "pages", "conversations")
LEAVING, ARRIVING = "supplier", "part"


def heterogeneous_sync(spark, root, schema: str = "SHARED"):
    """Two daily syncs of separate tables, each with its own columns; a third one, without changes, must copy nothing.

    Returns, for both runs, the version of each object with its rows and columns.
    """
    store = SnapshotStore(spark, new_work_dir(spark, "tables"))
    settings = sync.SyncSettings(database=DEPLOYMENT.database, feed_schema=None, keep=DEPLOYMENT.keep)
    first = {t: f"{t}_before" for t in CHANGING} | {t: t for t in (*STEADY, LEAVING)}
    second = {t: t for t in (*CHANGING, *STEADY, ARRIVING)}
    for days, tables in enumerate((first, second, second)):
        out = sync_tables(spark, store, {(schema, name): _t(spark, root, t) for name, t in tables.items()},
                          DEPLOYMENT.run_ts + dt.timedelta(days=days), DEPLOYMENT.run_id + days * 86_400_000, settings)
        if days == 2 and not out.isEmpty():
            raise RuntimeError("a sync of unchanged tables copied something")
    rows = store.object_log().filter("action <> 'DROP'").select("run_id", *OBJECT_KEY, "action", "curr_schema_name", "curr_table_version", "target_row_count").collect()
    width = {c: len(store.read_version(*c).columns) for c in {(r["curr_schema_name"], f"{r['object_name']}_{r['curr_table_version']:06d}") for r in rows}}
    return spark.createDataFrame([(*r, width[r["curr_schema_name"], f"{r['object_name']}_{r['curr_table_version']:06d}"]) for r in rows], (
        "run_id long, object_schema string, object_name string, action string, curr_schema_name string, curr_table_version int, row_count long, column_count int"))
