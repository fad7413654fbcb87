"""Change-feed requests: newest notice per object, time-zone conversion,
first-load bootstrap and the incremental filter."""

import datetime as dt

from pyspark.sql import functions as F

from snapshelf.operators.feeds import feed_bootstrap, feed_latest, requests_incremental
from snapshelf.operators.versions import next_versions
from snapshelf.sources.schemas import NOTICES, OBJECT_LOG

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 10)


def notices(spark):
    def d(day, h, m=0):
        return dt.datetime(2024, 1, day, h, m)

    rows = [("A", "r", 1, d(9, 8), d(9, 8, 5)), ("A", "r", 2, d(10, 0), d(10, 0, 5)),
            ("A", "r", 3, d(10, 0), d(10, 0, 10)), ("B", "r", 1, d(8, 20), d(8, 20, 5)),
            ("GONE", "r", 1, d(7, 9), d(7, 9, 5)), ("GONE", "r", 2, d(11, 9), d(11, 9, 5)),
            ("A", "r", 3, d(10, 0), d(10, 0, 10))]
    return spark.createDataFrame(rows, NOTICES)


def catalog(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([("BASE TABLE", "DB", "S", "A", 10, 1, ts), ("BASE TABLE", "DB", "S", "B", 20, 2, ts)],
                                 "object_type string, object_catalog string, object_schema string, "
                                 "object_name string, bytes long, row_count long, last_altered timestamp")


def test_feed_latest_picks_newest_and_converts_to_utc(spark):
    got = {r["object_name"]: r for r in feed_latest(notices(spark), START, "US/Eastern", "S").collect()}
    assert set(got) == {"A", "GONE"}
    assert got["A"]["request_ts"] == dt.datetime(2024, 1, 10, 5, 0)
    ids = feed_latest(notices(spark).filter(F.col("delivery_version") == 3), START, "US/Eastern", "S").collect()
    assert ids[0]["request_id"] == got["A"]["request_id"]


def test_bootstrap_keeps_listed_objects_before_start(spark):
    got = {r["object_name"]: r["request_ts"] for r in
           feed_bootstrap(notices(spark), catalog(spark), START, "US/Eastern", "S").collect()}
    assert got == {"A": dt.datetime(2024, 1, 9, 13, 0), "B": dt.datetime(2024, 1, 9, 1, 0)}


def test_next_versions_drops_unlisted_and_dates_schema_in_utc(spark):
    empty_log = spark.createDataFrame([], OBJECT_LOG)
    boot = feed_bootstrap(notices(spark), catalog(spark), START, "US/Eastern", "S")
    got = {r["object_name"]: r for r in next_versions(boot, catalog(spark), empty_log).collect()}
    assert got["B"]["next_schema_name"] == "S_2024_01_09" and got["B"]["next_table_version"] == 1
    latest = feed_latest(notices(spark), START, "US/Eastern", "S")
    assert {r["object_name"] for r in next_versions(latest, catalog(spark), empty_log).collect()} == {"A"}


def _log_row(request_id, commit):
    vals = {f.name: None for f in OBJECT_LOG.fields}
    vals.update(run_id=1, request_id=request_id, object_schema="S", object_name="A", action="CREATE",
                curr_schema_name="S_x", curr_table_version=1, source_commit_ts=commit)
    return tuple(vals[f.name] for f in OBJECT_LOG.fields)


def test_incremental_watermark_and_logged_ids(spark):
    feed = feed_latest(notices(spark), START, "US/Eastern", "S")
    a_id = [r for r in feed.collect() if r["object_name"] == "A"][0]["request_id"]
    at = dt.datetime(2024, 1, 10, 5, 0, tzinfo=UTC)
    log = spark.createDataFrame([_log_row(None, at)], OBJECT_LOG)
    assert {r["object_name"] for r in requests_incremental(feed, log).collect()} == {"GONE"}
    earlier = spark.createDataFrame([_log_row(None, at - dt.timedelta(seconds=1))], OBJECT_LOG)
    # A NULL id in the log does not hide anything.
    assert {r["object_name"] for r in requests_incremental(feed, earlier).collect()} == {"A", "GONE"}
    logged = spark.createDataFrame([_log_row(a_id, at - dt.timedelta(days=9))], OBJECT_LOG)
    assert {r["object_name"] for r in requests_incremental(feed, logged).collect()} == {"GONE"}
    assert {r["object_name"] for r in requests_incremental(feed, logged, use_watermark=False).collect()} == {"GONE"}


def test_repeated_autumn_hour_maps_to_earlier_instant(spark):
    from snapshelf.functions.timefmt import wall_to_utc
    df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 1, 30),)], "w timestamp_ntz")
    assert df.select(wall_to_utc(F.col("w"), "US/Eastern")).collect()[0][0] == dt.datetime(2026, 11, 1, 5, 30)
