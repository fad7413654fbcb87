"""The stream-driven sync over notices arriving as several files, stopped
and restarted from its checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from snapshelf.operators.feeds import feed_latest
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import SyncSettings
from snapshelf.sources.tables import read_table
from snapshelf.streaming.sync import stream_sync, synced_feed_objects


def test_restart_copies_each_new_request_once(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.01"
    notices = read_table(spark, root, "change_notices").filter(F.col("ingestion_dt").isNotNull())
    catalog = read_table(spark, root, "source_catalog")
    rows = read_table(spark, root, "source_rows")
    lo, hi = notices.agg(F.min("ingestion_dt"), F.max("ingestion_dt")).collect()[0]
    step = (hi - lo) / 4
    for p in range(4):
        end = hi + dt.timedelta(seconds=1) if p == 3 else lo + step * (p + 1)
        (notices.filter((F.col("ingestion_dt") >= lo + step * p) & (F.col("ingestion_dt") < end))
                .coalesce(1).write.parquet(f"{work_dir}/in/part{p}"))
    watched = f"{work_dir}/watched"
    settings = SyncSettings(feed_schema="FEED_GENERAL", zone="US/Eastern", keep=100)
    store = SnapshotStore(spark, f"{work_dir}/store")

    def stage(upto):
        for p in range(upto):
            spark.read.parquet(f"{work_dir}/in/part{p}").coalesce(1).write.mode("overwrite").parquet(f"{watched}/b{p}")

    def run():
        q = stream_sync(spark, store, f"{watched}/*", catalog, rows, f"{work_dir}/cp", settings, "PUB",
                        max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    stage(2)
    run()
    first_runs = store.object_log().select("run_id").distinct().count()
    stage(4)
    run()
    run()
    log = store.object_log()
    creates = log.filter(F.col("action") == "CREATE")
    assert creates.groupBy("object_schema", "object_name", "curr_table_version").count().filter("count > 1").count() == 0
    assert log.select("run_id").distinct().count() > first_runs
    got = {(r[0], r[1], r[2]) for r in synced_feed_objects(store, catalog, notices, "FEED_GENERAL").collect()}
    listed = {r[0] for r in catalog.filter(F.col("object_schema") == "FEED_GENERAL").select("object_name").collect()}
    want = {(r["object_schema"], r["object_name"], r["request_ts"])
            for r in feed_latest(notices, None, "US/Eastern", "FEED_GENERAL").collect() if r["object_name"] in listed}
    assert got == want
    published = {r["run_id"] for r in store.published("PUB").collect()}
    assert published == {log.agg(F.max("run_id")).collect()[0][0]}


def test_late_and_repeated_older_notices_add_no_copy(spark, work_dir):
    from snapshelf.sources.schemas import CATALOG, NOTICES
    from snapshelf.streaming.sync import sync_batch

    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    catalog = spark.createDataFrame([("BASE TABLE", "DB", "F", "A", 1, 1, ts)], CATALOG)
    rows = spark.createDataFrame([("F", "A", 1)], "object_schema string, object_name string, k int")
    settings = SyncSettings(feed_schema="F", zone="UTC", keep=100)
    store = SnapshotStore(spark, f"{work_dir}/store")

    def notice(version, hour):
        return ("A", "r", version, dt.datetime(2024, 1, 2, hour), None)

    for i, batch in enumerate([[notice(1, 1)], [notice(3, 5)], [notice(2, 3)], [notice(1, 1)], [notice(3, 5)]]):
        sync_batch(spark, store, spark.createDataFrame(batch, NOTICES), catalog, rows, settings, None,
                   now=ts + dt.timedelta(days=i + 1))
    creates = store.object_log().filter(F.col("action") == "CREATE")
    assert creates.count() == 2
    last = creates.orderBy(F.col("curr_table_version").desc()).first()
    assert last["request_ts"] == dt.datetime(2024, 1, 2, 5)
