"""Cost-balanced buckets and fixed batches, against hand-worked cases and a
brute-force evaluation of the formula."""

from collections import Counter
from fractions import Fraction
import math

import pytest
from pyspark.sql import functions as F

from snapshelf.operators.buckets import balanced_buckets, fixed_batches

GB = 10**9


def objects(spark, sizes_gb):
    rows = [("S", f"T{i:04d}", int(g * GB)) for i, g in enumerate(sizes_gb)]
    return spark.createDataFrame(rows, "object_schema string, object_name string, bytes long")


def counts(df, k_max=64):
    c = Counter(r["bucket"] for r in df.collect())
    top = max(c)
    return [c.get(b, 0) for b in range(1, top + 1)]


def brute(sizes, weight, min_items, max_buckets):
    n = len(sizes)
    order = sorted(range(n), key=lambda i: (sizes[i], f"T{i:04d}"))
    k = min(math.ceil(n / min_items), max_buckets)
    total = sum(sizes)
    out, run = {}, 0
    for r, i in enumerate(order, start=1):
        run += sizes[i]
        out[f"T{i:04d}"] = math.floor(Fraction(weight * run + r, weight * total + 1 + n) * k) + 1
    return out


@pytest.mark.parametrize("sizes,params,expected", [
    ([0] * 16, (8, 16, 4), [16]),
    ([0] * 17, (8, 16, 4), [8, 9]),
    ([1] * 64, (8, 16, 4), [16, 16, 16, 16]),
    ([0] * 63 + [1000], (8, 16, 4), [63, 0, 0, 1]),
    (list(range(1, 65)), (8, 16, 4), [31, 14, 10, 9]),
    (list(range(1, 65)), (1, 32, 32), [44, 20]),
])
def test_hand_worked_cases(spark, sizes, params, expected):
    w, m, k = params
    out = balanced_buckets(objects(spark, sizes), weight=w, min_items=m, max_buckets=k)
    assert counts(out) == expected


def test_matches_exact_formula_with_nulls_and_ties(spark):
    sizes = [0, 3, 3, 7, 0, 1, 5, 5, 2, 9, 4, 4, 4, 8, 6, 1, 2, 3, 0, 7, 11, 13, 0, 2, 6] * 3
    df = objects(spark, sizes).withColumn("bytes", F.when(F.col("object_name").endswith("7"), None)
                                          .otherwise(F.col("bytes")))
    got = {r["object_name"]: r["bucket"] for r in balanced_buckets(df.repartition(5)).collect()}
    eff = [0 if f"T{i:04d}".endswith("7") else s for i, s in enumerate(sizes)]
    assert got == brute(eff, 8, 16, 4)
    ordered = [got[f"T{i:04d}"] for i in sorted(range(len(eff)), key=lambda i: (eff[i], f"T{i:04d}"))]
    assert ordered == sorted(ordered) and set(ordered) <= set(range(1, 5))


def test_fixed_batches_of_sixteen(spark):
    rows = [("A", f"n{i:03d}") for i in range(35)] + [("B", "x"), ("B", "Y")]
    df = spark.createDataFrame(rows, "object_schema string, object_name string")
    got = sorted((r["object_schema"], r["batch"], r["items"]) for r in fixed_batches(df).collect())
    assert got == [("A", 0, 16), ("A", 1, 16), ("A", 2, 3), ("B", 0, 2)]
