"""Catalogs from file listings: a folder of tables and a snapshot store."""

import datetime as dt

from pyspark.sql import functions as F

from snapshelf.operators.retention import empty_namespaces, leftover_copies, orphan_copies
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import SyncSettings, sync_full
from snapshelf.sources.listing import folder_catalog
from snapshelf.sources.schemas import CATALOG
from snapshelf.sources.tables import read_table


def test_folder_catalog_counts_rows_and_bytes(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("nation", "region"):
        read_table(spark, root, name).repartition(2).write.parquet(f"{work_dir}/src/TPCH/{name}")
    read_table(spark, root, "orders").limit(0).write.parquet(f"{work_dir}/src/EMPTY/orders")
    got = {(r["object_schema"], r["object_name"]): r for r in folder_catalog(spark, f"{work_dir}/src", "DB").collect()}
    assert set(got) == {("TPCH", "nation"), ("TPCH", "region"), ("EMPTY", "orders")}
    assert got[("TPCH", "nation")]["row_count"] == 25 and got[("TPCH", "nation")]["bytes"] > 0
    assert got[("EMPTY", "orders")]["row_count"] == 0


def test_store_catalog_feeds_store_audits(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    rows = read_table(spark, root, "nation").select(
        F.lit("S").alias("object_schema"), F.when(F.col("n_nationkey") < 5, F.lit("odd name"))
        .otherwise(F.lit("nation")).alias("object_name"), F.col("n_nationkey").cast("long").alias("k"), "n_name")
    cat = spark.createDataFrame([("BASE TABLE", "DB", "S", n, 1, None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
                                 for n in ("nation", "odd name")], CATALOG)
    store = SnapshotStore(spark, f"{work_dir}/store")
    sync_full(spark, store, cat, rows, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 1000,
              SyncSettings(feed_schema=None), compact_after=False)
    listing = store.catalog()
    got = {(r["object_schema"], r["object_name"]): r["row_count"] for r in listing.collect()}
    assert got == {("S_2024_01_01", "nation_000001"): 20, ("S_2024_01_01", "odd name_000001"): 5}
    log = store.object_log()
    assert orphan_copies(log, listing).count() == 0
    assert leftover_copies(log, listing).count() == 0
    assert empty_namespaces(log, listing).count() == 0
