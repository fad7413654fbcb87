"""Work on many versions with the same columns takes as many jobs as on a few."""

import pytest
from pyspark.sql import functions as F

from snapshelf.plans.restore import _check
from snapshelf.plans.store import FOLDERS, SnapshotStore, copy_targets


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("many")))
    rows = spark.createDataFrame([("S", f"T{i}", i, "x") for i in range(12)] * 2, "object_schema string, object_name string, qty int, note string")
    store.write_versions(rows, copy_targets(spark, [("S", f"T{i}", "S_1", 1) for i in range(12)]))
    return store


def jobs(store, work):
    tracker = store.spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    work()
    return len(set(tracker.getJobIdsForGroup()) - before)


def names(some):
    return [("S_1", f"T{i}_000001") for i in some]


def test_copies_for_a_restored_run(store):
    copy = lambda some, to: store.copy_versions((*n, to, n[1]) for n in names(some))
    assert jobs(store, lambda: copy(range(2), "S_2")) == jobs(store, lambda: copy(range(12), "S_3"))
    assert sorted(map(tuple, store.read_version("S_3", "T7_000001").collect())) == [(7, "x")] * 2


def test_digests_of_replicated_versions(store):
    logged = [{"object_schema": "S", "object_name": f"T{i}", "curr_schema_name": "S_1", "curr_table_version": 1, "target_fingerprint": None} for i in range(12)]
    assert jobs(store, lambda: _check(store, store, logged[:2])) == jobs(store, lambda: _check(store, store, logged))
    assert set(_check(store, store, logged).values()) == {2}


def test_opened_names(store):
    seen = {}
    read = lambda some: store.read_each(names(some), lambda copy, rows: seen.__setitem__(copy, rows))
    assert jobs(store, lambda: read(range(2))) == jobs(store, lambda: read(range(12)))
    assert seen["S_1", "T5_000001"].agg(F.sum("qty")).first()[0] == 10


def test_erased_rows(store):
    erase = lambda some, least: store.rewrite_versions(names(some), lambda rows: rows.filter(F.col("qty") != least))
    assert jobs(store, lambda: erase(range(2), 99)) == jobs(store, lambda: erase(range(12), 99))
    erase(range(12), 3)
    assert store.read_version("S_1", "T3_000001").count() == 0 and store.read_version("S_1", "T4_000001").count() == 2


def test_versions_share_folders_and_go_alone(spark, work_dir):
    store = SnapshotStore(spark, work_dir)
    rows = spark.createDataFrame([("S", f"T{i}", i) for i in range(300) if i != 7], "object_schema string, object_name string, qty int")
    store.write_versions(rows, copy_targets(spark, [("S", f"T{i}", "S_1", 1) for i in range(300)]))
    files = lambda: spark.read.option("recursiveFileLookup", "true").parquet(store.data_dir)
    assert len(store.list_copies()) == 300 and len(files().inputFiles()) <= FOLDERS
    assert store.read_version("S_1", "T7_000001").columns == ["qty"] and store.read_version("S_1", "T7_000001").isEmpty()
    assert store.delete_versions([("S_1", "T8_000001"), ("S_1", "unknown")]) == 1
    assert len(store.list_copies()) == 299 and files().filter("qty = 8").isEmpty()
    assert sorted(r[0] for r in store.scan_versions("qty int").select("qty").collect()) == [i for i in range(300) if i not in (7, 8)]
    with pytest.raises(FileNotFoundError):
        store.read_version("S_1", "T8_000001")
    assert store.finish_rewrites() == 0


def test_versions_in_folders_of_their_own_are_still_read(spark, work_dir):
    store = SnapshotStore(spark, work_dir)
    for copy, n in (("A_000001", 1), ("B_000001", 2), ("B_000001~1", 3)):
        spark.range(n).write.parquet(f"{store.data_dir}/ns=S_1/copy={copy}")
    assert store.read_version("S_1", "A_000001").count() == 1 and store.rewritten_versions() == {("S_1", "B_000001")}
    store.copy_versions([("S_1", "B_000001", "S_2", "B_000002")])
    assert store.finish_rewrites() == 1                  # the folder from before rows were erased
    counts = {(r["object_schema"], r["object_name"]): r["row_count"] for r in store.catalog().collect()}
    assert counts == {("S_1", "A_000001"): 1, ("S_1", "B_000001"): 3, ("S_2", "B_000002"): 3}
