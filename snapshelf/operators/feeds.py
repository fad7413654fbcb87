"""Sync requests: from the catalog (full sync) or from a change feed.

A request says "consider this object" and carries an id and a time.  Full
syncs request every object and compare content; feed-driven syncs request only
objects with new notifications and copy them without comparing content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.ids import catalog_request_id, notice_request_id
from snapshelf.functions.ordering import top_per_key
from snapshelf.functions.timefmt import wall_literal, wall_to_utc
from snapshelf.sources.schemas import FEED, OBJECT_KEY
from snapshelf.sources.tables import user_objects

#: Log high-water mark used when the log is still empty.
EMPTY_LOG_WATERMARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def requests_full(catalog: DataFrame, now: dt.datetime) -> DataFrame:
    """One request per source object, fingerprinting on (full sync)."""
    return user_objects(catalog).select(
        "object_schema", "object_name", "object_type", "bytes",
        catalog_request_id("object_schema", "object_name", "last_altered").alias("request_id"),
        F.lit(now).cast("timestamp").alias("request_ts"),
        F.lit(True).alias("check_fingerprint"))


def feed_from_catalog(catalog: DataFrame, now: dt.datetime) -> DataFrame:
    """The catalog as a change feed: ids change only when ``last_altered`` does,
    so an incremental sync over it copies only objects altered since logged."""
    return user_objects(catalog).select(
        "object_schema", "object_name", "bytes",
        catalog_request_id("object_schema", "object_name", "last_altered").alias("request_id"),
        F.lit(now).cast("timestamp").alias("request_ts"))


def newest_notice(notices: DataFrame, *ties: F.Column) -> DataFrame:
    """Newest notice per ``view_name``: ingestion, then notification (NULL
    lowest), then delivery version, then ``ties``, all descending; exact
    repeats are one."""
    return top_per_key(notices, ["view_name"],
                       [F.col("ingestion_dt"), F.col("notification_dt"), F.col("delivery_version"), *ties])


def notices_as_requests(notices: DataFrame, zone: str, schema: str) -> DataFrame:
    """Turn notices into requests in UTC (bytes unknown)."""
    return notices.select(
        F.lit(schema).alias("object_schema"),
        F.col("view_name").alias("object_name"),
        F.lit(None).cast("long").alias("bytes"),
        notice_request_id().alias("request_id"),
        wall_to_utc(F.col("ingestion_dt"), zone).alias("request_ts"))


def feed_latest(notices: DataFrame, start: dt.datetime | None, zone: str, schema: str) -> DataFrame:
    """Newest notification per object among those ingested at or after
    ``start`` (provider wall clock), as requests with UTC times."""
    rows = notices
    if start is not None:
        rows = rows.filter(F.col("ingestion_dt") >= wall_literal(start))
    return notices_as_requests(newest_notice(rows), zone, schema)


def feed_bootstrap(notices: DataFrame, catalog: DataFrame, start: dt.datetime, zone: str,
                   schema: str) -> DataFrame:
    """First load: the newest notification before ``start`` of each feed object
    listed in the catalog under ``schema`` (names compared exactly)."""
    listed = catalog.filter(F.col("object_schema") == F.lit(schema)).select(
        F.col("object_name").alias("view_name"))
    rows = (notices.filter(F.col("ingestion_dt") < wall_literal(start))
                   .join(listed, "view_name", "left_semi"))
    return notices_as_requests(newest_notice(rows), zone, schema)


def log_watermark(object_log: DataFrame) -> DataFrame:
    """One row: the log's high-water mark ``_w`` (largest source commit time)."""
    return object_log.agg(F.coalesce(F.max("source_commit_ts"),
                                     F.lit(EMPTY_LOG_WATERMARK).cast("timestamp")).alias("_w"))


def requests_incremental(feed: DataFrame, object_log: DataFrame, use_watermark: bool = True) -> DataFrame:
    """Feed rows not yet logged (by request id) and, unless ``use_watermark`` is
    off, later than the log's high-water mark.  Fingerprinting is off.

    NULL ids in the log never hide requests (anti join, not ``NOT IN``).
    """
    rows = feed
    if use_watermark:
        # A global aggregate is exactly one row, so broadcasting it is bounded.
        rows = (rows.crossJoin(F.broadcast(log_watermark(object_log)))
                    .filter(F.col("request_ts") > F.col("_w")).drop("_w"))
    logged = object_log.select("request_id").filter(F.col("request_id").isNotNull())
    return (rows.join(logged, "request_id", "left_anti")
                .select("object_schema", "object_name", "bytes", "request_id", "request_ts",
                        F.lit(False).alias("check_fingerprint")))


def checked_feed(feed: DataFrame) -> DataFrame:
    """The newest row per object of any relation that can drive a sync.

    A feed has the columns ``object_schema``, ``object_name``, ``bytes`` (may be NULL),
    ``request_id`` and ``request_ts``; others are ignored.  A missing column or a NULL id is an
    error: without ids, a request that was logged before could not be recognised.
    """
    missing = [c for c in FEED.names if c not in feed.columns]
    if missing:
        raise ValueError(f"the feed lacks the columns {', '.join(missing)}")
    rows = feed.select(*[F.col(f.name).cast(f.dataType) for f in FEED.fields])
    if not rows.filter(F.col("request_id").isNull()).isEmpty():
        raise ValueError("the feed has rows without a request_id")
    return top_per_key(rows, OBJECT_KEY, [F.col("request_ts"), F.col("request_id")])
