"""Order-independent content digests of whole tables or of groups of rows.

A digest is built from three aggregates over per-row hashes:

* ``count(*)``
* ``sum(h1)`` and ``sum(h2)``: two 64-bit row hashes (different seeds), summed
  exactly as ``decimal(38,0)`` so that no overflow occurs and the order of
  rows and partitions does not matter, while repeated rows still count.

The row hash encodes an is-null flag before every value, recursively inside
arrays, maps and structs, because Spark's ``xxhash64`` skips NULLs (so
``(1, NULL)`` and ``(NULL, 1)`` would otherwise collide, and ``[]`` would equal
``[NULL]``).  Strings are hashed one after another with the running hash as
seed, so ``('ab', 'c')`` and ``('a', 'bc')`` differ.  Column names and types
enter the final digest, so a renamed or retyped column changes it.  An empty
table has a digest too (count 0, sums 0), never NULL.

Everything is a built-in aggregate, so a grouped digest is a hash aggregate
with map-side partial aggregation: a hot object holding a third of all rows
is pre-aggregated in every task before the shuffle.  The digest detects
accidental change; it is not cryptographic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUM_TYPE = "decimal(38,0)"
# Extra seed material for the second row hash.
_SECOND_SEED = "snapshelf-h2"


def _encode(col: Column, dtype: T.DataType) -> Column:
    """A value whose ``xxhash64`` is sensitive to NULL positions at any depth."""
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[_encode(col[f.name], f.dataType).alias(f"f{i}")
                           for i, f in enumerate(dtype.fields)])
        return F.struct(col.isNull().alias("n"), inner.alias("v"))
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        if isinstance(elem, (T.StructType, T.ArrayType, T.MapType)) or type(elem).__name__ == "VariantType":
            items = F.transform(col, lambda x: _encode(x, elem))
        else:
            # A flag array zipped with the values: the lambda only tests for
            # NULL, which is far cheaper than building a struct per element.
            items = F.arrays_zip(F.transform(col, lambda x: x.isNull()), col)
        return F.struct(col.isNull().alias("n"), F.size(col).alias("k"), items.alias("v"))
    if isinstance(dtype, T.MapType):
        entry = T.StructType([T.StructField("key", dtype.keyType),
                              T.StructField("value", dtype.valueType)])
        entries = F.array_sort(F.map_entries(col))
        return _encode(entries, T.ArrayType(entry))
    if type(dtype).__name__ == "VariantType":
        return F.struct(col.isNull().alias("n"), F.to_json(col).alias("v"))
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def row_hashes(schema: T.StructType, columns: Sequence[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the listed columns of each row."""
    names = list(columns) if columns is not None else schema.names
    fields = {f.name: f for f in schema.fields}
    parts = [_encode(F.col(f"`{n}`"), fields[n].dataType) for n in names]
    if not parts:
        return F.lit(0).cast("long"), F.lit(0).cast("long")
    return F.xxhash64(*parts), F.xxhash64(F.lit(_SECOND_SEED), *parts)


def schema_signature(schema: T.StructType, columns: Sequence[str] | None = None) -> str:
    """Names and types of the hashed columns, part of every digest."""
    names = list(columns) if columns is not None else schema.names
    fields = {f.name: f for f in schema.fields}
    return ",".join(f"{n}:{fields[n].dataType.simpleString()}" for n in names)


def _digest(signature: str, n: Column, s1: Column, s2: Column) -> Column:
    return F.md5(F.concat_ws("|", F.lit(signature), n.cast("string"),
                             F.coalesce(s1, F.lit(0).cast(_SUM_TYPE)).cast("string"),
                             F.coalesce(s2, F.lit(0).cast(_SUM_TYPE)).cast("string")))


def digest_aggregates(schema: T.StructType, columns: Sequence[str] | None = None) -> list[Column]:
    """Partial aggregates ``_fp_n, _fp_s1, _fp_s2`` to use inside ``agg``."""
    h1, h2 = row_hashes(schema, columns)
    return [F.count(F.lit(1)).alias("_fp_n"),
            F.sum(h1.cast(_SUM_TYPE)).alias("_fp_s1"),
            F.sum(h2.cast(_SUM_TYPE)).alias("_fp_s2")]


def digest_from_aggregates(schema: T.StructType, columns: Sequence[str] | None = None) -> Column:
    """Final digest string from the columns made by :func:`digest_aggregates`."""
    return _digest(schema_signature(schema, columns), F.col("_fp_n"), F.col("_fp_s1"), F.col("_fp_s2"))


def empty_digest(schema: T.StructType, columns: Sequence[str] | None = None) -> Column:
    """Digest of a table with no rows and the given columns (a literal)."""
    zero = F.lit(0).cast(_SUM_TYPE)
    return _digest(schema_signature(schema, columns), F.lit(0).cast("long"), zero, zero)


def table_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``fingerprint`` of all rows of ``df``."""
    return (df.agg(*digest_aggregates(df.schema, columns))
              .select(F.col("_fp_n").alias("row_count"),
                      digest_from_aggregates(df.schema, columns).alias("fingerprint")))


def grouped_fingerprint(df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None,
                        count_name: str = "row_count", digest_name: str = "fingerprint") -> DataFrame:
    """Per group of ``by``: row count and digest over ``columns`` (default: the rest)."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    return (df.groupBy(*by).agg(*digest_aggregates(df.schema, cols))
              .select(*by, F.col("_fp_n").alias(count_name),
                      digest_from_aggregates(df.schema, cols).alias(digest_name)))
