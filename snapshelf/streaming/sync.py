"""Keeping a snapshot store current from the notification stream.

Every micro-batch of notices becomes requests (newest notice per object in
the batch, UTC times), keeps those whose request id the object log does not
hold yet and whose object the catalog lists, copies those objects, commits
one run and publishes it.  A notice counts only if it outranks all that were
followed before, so late and repeated older notices copy nothing.  The store
keeps the followed notices; it adds those of a batch after the batch's commit,
and the logged request ids make a batch that is replayed in between copy
nothing: it only publishes its run if that was still to do.  A batch stopped before its
commit is redone in full on restart (its unlogged copies are replaced).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshelf.operators.feeds import newest_notice, notices_as_requests
from snapshelf.operators.versions import latest_create
from snapshelf.plans.publish import publish
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import SyncSettings, _plan, _run, execute_copies, select_feed_requests
from snapshelf.sources.notices import split_notices
from snapshelf.sources.schemas import OBJECT_KEY
from snapshelf.streaming.notices import notice_stream


def unfollowed(notices: DataFrame, followed: DataFrame) -> DataFrame:
    """The newest notice of each object, if it outranks the object's ``followed`` ones."""
    both = notices.withColumn("_old", F.lit(0)).unionByName(followed.withColumn("_old", F.lit(1)))
    return newest_notice(both, F.col("_old")).filter("_old = 0").drop("_old")


def sync_batch(spark: SparkSession, store: SnapshotStore, notices: DataFrame, catalog: DataFrame,
               source_rows: DataFrame, settings: SyncSettings, namespace: str | None,
               now: dt.datetime | None = None, on_committed: Callable[[], None] | None = None) -> DataFrame:
    """Sync the objects requested by one batch of notices; returns the run's
    log rows (none when no notice is newer than those followed before).
    ``on_committed`` is called between the run's commit and everything after it."""
    now = now or dt.datetime.now(dt.timezone.utc)
    rid = store.next_run_id(now)
    valid, _ = split_notices(notices)
    newer = unfollowed(valid, store.followed_notices())
    feed = notices_as_requests(newer, settings.zone, settings.feed_schema)

    def body(_session: int) -> DataFrame:
        log = store.object_log()
        reqs = select_feed_requests(feed, catalog, log, use_watermark=False)
        planned = (_plan(reqs, log).withColumn("source_row_count", F.lit(None).cast("long"))
                   .withColumn("source_fingerprint", F.lit(None).cast("string")))
        return execute_copies(store, planned, source_rows, catalog, rid, now,
                              None, feed_mode=True)

    out = _run(store, "SYNC", body, f"call SYNC stream run {rid}")
    if on_committed is not None and not out.isEmpty():
        on_committed()
    if namespace is not None:
        # The run that answered these notices, also if an earlier attempt at this batch committed it.
        answered = store.object_log().filter("action = 'CREATE'").join(feed.select("request_id"), "request_id", "left_semi").agg(F.max("run_id")).first()[0]
        served = store.published(namespace).agg(F.max("run_id")).first()[0]
        if answered is not None and (served is None or served < answered):
            publish(spark, store, namespace, 0)
    store.follow_notices(newer)
    return out


Source = DataFrame | Callable[[], DataFrame]


def stream_sync(spark: SparkSession, store: SnapshotStore, source: str, catalog: Source,
                source_rows: Source, checkpoint: str, settings: SyncSettings = SyncSettings(),
                namespace: str | None = None, max_files_per_trigger: int | None = None,
                available_now: bool = True, pattern: str | None = None,
                on_committed: Callable[[], None] | None = None) -> StreamingQuery:
    """Run :func:`sync_batch` for every micro-batch of the notice stream.

    ``catalog`` and ``source_rows`` of a stream that keeps running must be functions that read the
    source: a DataFrame keeps the list of files that it was made with, and would copy old rows.
    """
    read = lambda rows: rows() if callable(rows) else rows

    def each(batch: DataFrame, _batch_id: int) -> None:
        sync_batch(spark, store, batch, read(catalog), read(source_rows), settings, namespace, on_committed=on_committed)

    w = (notice_stream(spark, source, max_files_per_trigger, pattern).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def synced_feed_objects(store: SnapshotStore, catalog: DataFrame, notices: DataFrame, schema: str) -> DataFrame:
    """Per listed feed object with notices: the request time of its latest copy."""
    listed = catalog.filter(F.col("object_schema") == schema).select(*OBJECT_KEY).distinct()
    noticed = notices.select(F.lit(schema).alias("object_schema"), F.col("view_name").alias("object_name")).distinct()
    latest = latest_create(store.object_log()).select(*OBJECT_KEY, F.col("request_ts").alias("last_request_ts"))
    return listed.join(noticed, OBJECT_KEY, "left_semi").join(latest, OBJECT_KEY, "inner")
