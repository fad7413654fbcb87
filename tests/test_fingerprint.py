"""Digest laws: order and partitioning never matter; any cell, repeat, NULL
position, boundary between strings or column name does."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.functions.fingerprint import grouped_fingerprint, table_fingerprint

SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("s", T.StringType()), T.StructField("t", T.StringType()),
    T.StructField("d", T.DecimalType(18, 4)), T.StructField("xs", T.ArrayType(T.IntegerType())),
    T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("r", T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])),
])


def fp(spark, rows, schema=SCHEMA):
    return table_fingerprint(spark.createDataFrame(rows, schema)).collect()[0]


def row(**kw):
    base = dict(a=1, b=2, s="ab", t="c", d=None, xs=[1, 2], m={"k": 1}, r=(1, 2))
    base.update(kw)
    return tuple(base[f.name] for f in SCHEMA.fields)


def test_order_and_partitioning_do_not_matter(spark):
    rows = [row(a=i, s=f"v{i}") for i in range(50)]
    one = fp(spark, rows)
    df = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7)
    assert table_fingerprint(df).collect()[0] == one


def test_map_key_order_does_not_matter(spark):
    assert fp(spark, [row(m={"a": 1, "b": 2})]) == fp(spark, [row(m={"b": 2, "a": 1})])


def test_empty_tables_have_equal_non_null_digest(spark):
    e1, e2 = fp(spark, []), fp(spark, [])
    assert e1 == e2 and e1["fingerprint"] is not None and e1["row_count"] == 0


@pytest.mark.parametrize("left,right", [
    (dict(a=1, b=None), dict(a=None, b=1)),
    (dict(xs=[1, None]), dict(xs=[None, 1])),
    (dict(r=(1, None)), dict(r=(None, 1))),
    (dict(s="ab", t="c"), dict(s="a", t="bc")),
    (dict(s=None), dict(s="")),
    (dict(xs=None), dict(xs=[])),
    (dict(xs=[]), dict(xs=[None])),
    (dict(r=None), dict(r=(None, None))),
    (dict(d=None), dict(d=Decimal("0"))),
])
def test_moved_or_changed_values_change_the_digest(spark, left, right):
    assert fp(spark, [row(**left)]) != fp(spark, [row(**right)])


def test_repeats_count(spark):
    x, y = row(a=1), row(a=2)
    assert fp(spark, [x, x]) != fp(spark, [y, y])
    assert fp(spark, [x, x]) != fp(spark, [x])


def test_renamed_or_retyped_column_changes_the_digest(spark):
    df = spark.createDataFrame([row()], SCHEMA)
    base = table_fingerprint(df).collect()[0]["fingerprint"]
    assert table_fingerprint(df.withColumnRenamed("a", "a2")).collect()[0]["fingerprint"] != base
    assert table_fingerprint(df.withColumn("a", F.col("a").cast("long"))).collect()[0]["fingerprint"] != base


def test_variant_key_order_does_not_matter(spark):
    df = spark.createDataFrame([(json.dumps({"a": 1, "b": [1, 2]}),), (json.dumps({"b": [1, 2], "a": 1}),)], "j string")
    v = df.select(F.parse_json("j").alias("v"))
    one = table_fingerprint(v.limit(1)).collect()[0]["fingerprint"]
    rows = v.collect()
    assert len(rows) == 2
    other = table_fingerprint(v.filter(F.to_json("v").contains('"a":1')).orderBy(F.rand()).limit(1)).collect()[0]
    assert other["fingerprint"] == one


def test_grouped_digest_equals_per_group_table_digest(spark):
    rows = [("g1", i, f"x{i}") for i in range(10)] + [("g2", i, None) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k int, v string")
    grouped = {r["g"]: r["fingerprint"] for r in grouped_fingerprint(df, ["g"], ["k", "v"]).collect()}
    for g in ("g1", "g2"):
        solo = table_fingerprint(df.filter(F.col("g") == g).select("k", "v")).collect()[0]["fingerprint"]
        assert grouped[g] == solo


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.text(max_size=3))),
                min_size=0, max_size=12), st.randoms())
def test_equal_multisets_have_equal_digests(spark, rows, rnd):
    schema = "a int, s string"
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = table_fingerprint(spark.createDataFrame(rows, schema)).collect()[0]
    b = table_fingerprint(spark.createDataFrame(shuffled, schema).repartition(3)).collect()[0]
    assert a == b
    if rows:
        c = table_fingerprint(spark.createDataFrame(rows[1:], schema)).collect()[0]
        assert c != a


def test_digests_of_differently_shaped_tables(spark, data_dir):
    from snapshelf.operators.content import table_digests
    from snapshelf.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    names = ["nation", "region", "customer", "orders", "part", "supplier", "embeddings"]
    tables = {("TPCH", n): read_table(spark, root, n) for n in names}
    got = {r["object_name"]: (r["row_count"], r["fingerprint"]) for r in table_digests(tables, batch=3).collect()}
    for n in names:
        one = table_fingerprint(read_table(spark, root, n).repartition(4)).collect()[0]
        assert got[n] == (one["row_count"], one["fingerprint"])
    assert len({fp for _, fp in got.values()}) == len(names)
