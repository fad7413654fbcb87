"""Every version can be rebuilt from the history, and adding one again changes nothing."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapshelf.operators.history import follow_versions, rows_at
from snapshelf.plans.history import RowHistory
from snapshelf.plans.keyed import KeyedTable

ROWS = "object_schema string, object_name string, n int, note string, tags array<string>"


def versions(spark, names, number):
    return spark.createDataFrame([("S", n, number) for n in names], "object_schema string, object_name string, table_version int")


def counted(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_every_version_can_be_rebuilt(spark, work_dir):
    rng = random.Random(4)
    row = lambda name: ("S", name, rng.choice([None, 1, 2]), rng.choice([None, "", "a", "A "]), rng.choice([None, [], ["x"], [None]]))
    # Object A grows and shrinks with many equal rows, B is empty in version 2, C only joins in version 3.
    held = {v: [row("A") for _ in range(rng.randrange(60))] + ([] if v == 2 else [row("B")] * v) + ([row("C")] if v >= 3 else []) for v in range(1, 6)}
    payload = spark.createDataFrame([], ROWS).drop("object_schema", "object_name").schema
    history = RowHistory(spark, f"{work_dir}/history", payload, parts=4)
    for v, rows in held.items():
        names = ["A", "B"] + ["C"] * (v >= 3)
        frame = spark.createDataFrame(rows, ROWS)
        assert history.add(frame, versions(spark, names, v)) == len(names)
        before = counted(history.read())
        assert history.add(frame, versions(spark, names, v)) == 0
        assert counted(history.read()) == before
    for v, rows in held.items():
        assert counted(rows_at(history.read(), v)) == counted(spark.createDataFrame(rows, ROWS))
    assert history.add(spark.createDataFrame([], ROWS), versions(spark, ["A"], 3)) == 0      # an older version is left out


def test_rows_that_end_are_the_youngest(spark, work_dir):
    one = spark.createDataFrame([("S", "A", 1)], "object_schema string, object_name string, n int")
    history = RowHistory(spark, work_dir, one.select("n").schema)
    for v, times in enumerate((1, 3, 2, 0), 1):
        rows = one.limit(0)
        for _ in range(times):
            rows = rows.unionByName(one)
        history.add(rows, versions(spark, ["A"], v))
    assert sorted(tuple(r)[3:] for r in history.read().collect()) == [(1, 4, 1), (2, 3, 1), (2, 4, 1)]


def test_rows_are_shuffled_once(spark, work_dir):
    rows = spark.createDataFrame([("S", "A", 1)], "object_schema string, object_name string, n int")
    history = RowHistory(spark, work_dir, rows.select("n").schema)
    history.add(rows, versions(spark, ["A"], 1))
    spans = follow_versions(history.read(), rows, F.broadcast(versions(spark, ["A"], 2)), history.table.part())
    assert spans._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    written = []
    history.table.replace = lambda others, parts, step, gathered: written.append(gathered)
    history.add(rows, versions(spark, ["A"], 2))
    assert written[0].columns == history.table.schema.names      # the spans are written as they come out


def test_equal_numbers_of_different_bits_meet(spark, work_dir):
    rows = lambda zero: spark.createDataFrame([("S", "A", zero, (zero,)), ("S", "A", float("nan"), (float("nan"),))],
                                              "object_schema string, object_name string, x double, y struct<z:double>")
    history = RowHistory(spark, work_dir, rows(0.0).select("x", "y").schema)
    history.add(rows(0.0), versions(spark, ["A"], 1))
    history.add(rows(-0.0), versions(spark, ["A"], 2))
    assert [tuple(r)[4:] for r in history.read().collect()] == [(1, None, 1)] * 2


def test_clashing_columns_are_refused(spark, work_dir):
    with pytest.raises(ValueError, match="copies"):
        RowHistory(spark, work_dir, spark.createDataFrame([], "copies int").schema)


def test_an_update_writes_only_the_parts_it_touches(spark, work_dir):
    rows = spark.createDataFrame([(i, "a") for i in range(200)], "k int, v string")
    table = KeyedTable(spark, work_dir, rows.schema, ["k"], parts=16)
    table.upsert(rows, 0)
    old = dict(table._head())
    change = spark.createDataFrame([(7, "b"), (500, "b")], rows.schema)
    for _ in range(2):                                   # the second time as a replay
        table.upsert(change, 1)
    new = dict(table._head())
    assert {p for p in new if new[p] != old.get(p)} == set(table.parts_of(change))
    assert {tuple(r) for r in table.read().collect()} == {(i, "b" if i == 7 else "a") for i in range(200)} | {(500, "b")}
