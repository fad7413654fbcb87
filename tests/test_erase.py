"""Erasing rows from stored versions, and syncing a source that changes meanwhile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshelf.plans.compact import compact
from snapshelf.plans.consistent import SourceUnsettled, sync_consistent
from snapshelf.plans.erase import erase_rows
from snapshelf.plans.restore import replicate
from snapshelf.plans.store import SnapshotStore

ROWS = "object_schema string, object_name string, symbol string, qty int"


def gone():
    return F.col("symbol").endswith(".X"), "symbol string"


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def frame(spark, content):
    """Rows of objects given as {name: [(symbol, qty), ...]}."""
    return spark.createDataFrame([("S", name, *r) for name, rs in content.items() for r in rs], ROWS)


@pytest.fixture()
def store(spark, work_dir):
    store = SnapshotStore(spark, f"{work_dir}/primary")
    for n, first in ((1, ("a.X", 1)), (2, ("b", 7))):
        content = {"A": [first, first, ("a", 2), (None, 3)], "b c": [("b.X", None)], "C": [("c.x", 1), ("c.X ", 2)]}
        sync_consistent(spark, store, lambda content=content: frame(spark, content), day(n), n * 1000)
    return store


def files(spark, store):
    return {f.partition("/data/")[2] for f in spark.read.option("recursiveFileLookup", "true").parquet(store.data_dir).inputFiles()}


def test_restless_source_commits_nothing(spark, work_dir):
    store, n = SnapshotStore(spark, f"{work_dir}/store"), [0]
    with pytest.raises(SourceUnsettled):
        sync_consistent(spark, store, lambda: frame(spark, {"A": [("a", n[0])]}), day(1), 1000, rounds=2, on_copied=lambda i: n.__setitem__(0, i))
    assert store.object_log().isEmpty()
    assert [r["status"] for r in store.run_log().orderBy("id").collect()] == ["BEGIN", "FAILURE"]
