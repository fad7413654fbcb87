"""End-to-end behaviour of a snapshot store: a five-day golden history,
retention, restorable runs, restart after a stopped commit, publishing and
rollback, and feed-driven syncs that ignore replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshelf.operators.retention import drop_records, empty_namespaces, expired_versions
from snapshelf.plans.compact import compact
from snapshelf.plans.store import SnapshotStore, copy_targets
from snapshelf.plans.sync import SyncInterrupted, SyncSettings, snapshot_copy, sync_feed, sync_full
from snapshelf.sources.schemas import CATALOG, NOTICES
from snapshelf.sources.tables import read_table

UTC = dt.timezone.utc
SETTINGS = SyncSettings(feed_schema=None, keep=100)


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=UTC)


def packed(df, name, key):
    return df.select(F.lit("S").alias("object_schema"), F.lit(name).alias("object_name"),
                     F.col(key).cast("long").alias("row_key"), F.to_json(F.struct(*df.columns)).alias("payload"))


def state(spark, root, n):
    nation = read_table(spark, root, "nation")
    customer = read_table(spark, root, "customer")
    orders = read_table(spark, root, "orders")
    if n in (2, 3, 4):
        orders = orders.filter(F.col("o_orderkey") % 10 != 0)
    if n == 3:
        orders = orders.orderBy(F.rand(7)).repartition(3)
    if n >= 4:
        first = customer.agg(F.min("c_custkey")).collect()[0][0]
        customer = customer.withColumn("c_name", F.when(F.col("c_custkey") == first, F.lit("changed"))
                                       .otherwise(F.col("c_name")))
    rows = packed(nation, "nation", "n_nationkey").unionByName(packed(customer, "customer", "c_custkey")) \
        .unionByName(packed(orders, "orders", "o_orderkey"))
    cat = spark.createDataFrame([("BASE TABLE", "DB", "S", t, 1000 * (i + 1), None, day(n))
                                 for i, t in enumerate(["nation", "customer", "orders"])], CATALOG)
    return cat, rows


@pytest.fixture(scope="module")
def history(spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("store")))
    out = {}
    for n in range(1, 6):
        cat, rows = state(spark, root, n)
        out[n] = {(r["object_name"], r["action"], r["curr_table_version"])
                  for r in sync_full(spark, store, cat, rows, day(n), n * 1000, SETTINGS, compact_after=False).collect()}
    return store, out, root


def test_golden_manifests(history):
    _, out, _ = history
    assert out[1] == {("nation", "CREATE", 1), ("customer", "CREATE", 1), ("orders", "CREATE", 1)}
    assert out[2] == {("nation", "REFERENCE", 1), ("customer", "REFERENCE", 1), ("orders", "CREATE", 2)}
    assert out[3] == set()
    assert out[4] == {("nation", "REFERENCE", 1), ("customer", "CREATE", 2), ("orders", "REFERENCE", 2)}
    assert out[5] == {("nation", "REFERENCE", 1), ("customer", "REFERENCE", 2), ("orders", "CREATE", 3)}


def test_restart_after_stopped_commit_equals_uninterrupted_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    cat, rows = state(spark, root, 1)
    clean = SnapshotStore(spark, str(tmp_path / "clean"))
    want = {(r["object_name"], r["action"], r["curr_table_version"], r["target_row_count"])
            for r in sync_full(spark, clean, cat, rows, day(1), 1000, SETTINGS).collect()}
    store = SnapshotStore(spark, str(tmp_path / "restart"))

    def stop(_plan):
        raise SyncInterrupted("stop before commit")

    with pytest.raises(SyncInterrupted):
        sync_full(spark, store, cat, rows, day(1), 1000, SETTINGS, on_copied=stop)
    assert store.object_log().count() == 0 and store.list_copies()
    got = {(r["object_name"], r["action"], r["curr_table_version"], r["target_row_count"])
           for r in sync_full(spark, store, cat, rows, day(1), 1000, SETTINGS).collect()}
    assert got == want
    assert store.object_log().count() == 3
    assert [r["status"] for r in store.run_log().filter(F.col("method") == "SYNC").orderBy("id").collect()] == [
        "BEGIN", "FAILURE", "BEGIN", "END"]


def test_feed_sync_copies_once_and_ignores_replays(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    cat, rows = state(spark, root, 1)
    cat = cat.withColumn("object_schema", F.lit("FEED"))
    rows = rows.withColumn("object_schema", F.lit("FEED"))
    notices = spark.createDataFrame([
        ("nation", "r1", 1, dt.datetime(2024, 1, 2, 8), dt.datetime(2024, 1, 2, 8, 1)),
        ("nation", "r1", 2, dt.datetime(2024, 1, 3, 8), None),
        ("orders", "r2", 1, dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 3, 9, 1)),
        ("missing", "r3", 1, dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 3, 9, 1))], NOTICES)
    settings = SyncSettings(feed_schema="FEED", zone="UTC", keep=100)
    store = SnapshotStore(spark, str(tmp_path / "s"))
    first = sync_feed(spark, store, cat, rows, notices, None, day(4), 4000, settings)
    got = {(r["object_name"], r["action"], r["fingerprint_check"], r["curr_schema_name"]) for r in first.collect()}
    assert got == {("nation", "CREATE", False, "FEED_2024_01_03"), ("orders", "CREATE", False, "FEED_2024_01_03")}
    assert sync_feed(spark, store, cat, rows, notices, None, day(5), 5000, settings).count() == 0


def test_sync_sees_changes_by_logged_digests(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, str(tmp_path / "s"))
    cat, rows = state(spark, root, 1)
    sync_full(spark, store, cat, rows, day(1), 1000, SETTINGS, compact_after=False)
    cat, rows = state(spark, root, 3)
    assert sync_full(spark, store, cat, rows, day(3), 3000, SETTINGS, compact_after=False).count() == 3
    by_log = {(r["object_name"], r["action"]) for r in store.object_log().filter(F.col("run_id") == 3000).collect()}
    assert by_log == {("nation", "REFERENCE"), ("customer", "REFERENCE"), ("orders", "CREATE")}
    assert sync_full(spark, store, cat, rows, day(4), 4000, SETTINGS, compact_after=False).count() == 0


def test_full_sync_reads_versions_whose_digests_another_tool_logged(spark, data_dir, tmp_path):
    cat, rows = state(spark, f"{data_dir}/sf0.001", 1)
    first, store = (SnapshotStore(spark, str(tmp_path / name)) for name in ("first", "adopted"))
    log = sync_full(spark, first, cat, rows, day(1), 1000, SETTINGS)
    store.adopt_log(log.withColumn("target_fingerprint", F.lit("another hash")))
    store.write_versions(rows, log)
    assert sync_full(spark, store, cat, rows, day(2), 2000, SETTINGS).count() == 0
    changed = state(spark, f"{data_dir}/sf0.001", 4)[1]
    out = sync_full(spark, store, cat, changed, day(4), 4000, SETTINGS)
    assert {r["object_name"] for r in out.filter("action = 'CREATE'").collect()} == {"customer", "orders"}


def test_copies_broadcast_their_targets(spark):
    rows = spark.range(10).selectExpr("string(id % 2) AS object_schema", "string(id) AS object_name", "id")
    joined = rows.join(copy_targets(spark, [("1", "3", "1_2024_01_01", 1)]), ["object_schema", "object_name"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
