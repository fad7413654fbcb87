"""Totals of a store follow its newest versions and read only new ones."""

import datetime as dt

import pytest

from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import SyncSettings, sync_full
from snapshelf.plans.totals import StoreTotals
from snapshelf.sources.schemas import CATALOG

UTC = dt.timezone.utc
ROWS = "object_schema string, object_name string, symbol string, qty int, as_of timestamp"


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=UTC)


def sync(spark, store, tables, n):
    """One sync of a source with the given ``(symbol, qty)`` rows per table."""
    catalog = spark.createDataFrame([("BASE TABLE", "DB", "S", t, 1, len(rows), day(n)) for t, rows in tables.items()], CATALOG)
    rows = spark.createDataFrame([("S", t, symbol, qty, day(1)) for t, rows in tables.items() for symbol, qty in rows], ROWS)
    sync_full(spark, store, catalog, rows, day(n), n * 1000, SyncSettings(feed_schema=None), compact_after=False)
    return rows.schema


def test_totals_follow_the_newest_versions(spark, work_dir, monkeypatch):
    store = SnapshotStore(spark, f"{work_dir}/store")
    first = {"a": [("x", 1), ("x", 1), (None, None)], "b": [("x", 5), ("gone", 2)], "empty": []}
    schema = sync(spark, store, first, 1)
    totals = StoreTotals(store, f"{work_dir}/totals", schema, "symbol", "qty", "as_of", parts=4)

    def read():
        return {r["symbol"]: (r["objects"], r["row_count"], r["total_qty"]) for r in totals.read().collect()}

    assert (totals.refresh(), totals.refresh()) == (3, 0)
    old = {"x": (2, 3, 7), None: (1, 1, None), "gone": (1, 1, 2)}
    assert read() == old
    sync(spark, store, {**first, "b": [("", 4)]}, 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(totals._totals, "replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            totals.refresh()
    assert read() == old
    assert totals.refresh() == 1
    assert read() == {"x": (1, 2, 2), None: (1, 1, None), "": (1, 1, 4)}
