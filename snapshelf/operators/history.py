"""One history of rows with the versions in which they were valid, instead of whole snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.sources.schemas import OBJECT_KEY

VERSION, SPAN = "table_version", ["valid_from", "valid_to", "copies"]
#: Tasks that share the rows of one part, so that none gets all rows of a large object.
SLICES = 16
#: Types whose equal values always have the same hash.
_EXACT = (T.IntegralType, T.DecimalType, T.BooleanType, T.DateType, T.TimestampType)


def follow_versions(open_rows: DataFrame, new_rows: DataFrame, versions: DataFrame, part: Column) -> DataFrame:
    """Spans of the rows of some objects after each got one more version.

    ``open_rows`` are the rows valid so far, with their spans; ``new_rows`` those of the new versions;
    ``versions`` gives each object's new ``table_version``.  Of equal rows, as many as both sides
    have stay valid, the longest-standing first; the others end, or begin, with the new version.
    Rows are equal if all columns are, NULLs included, so columns must be of types that Spark can group by.

    ``part`` is an integer made of an object's key.  The spans of a part come out in at most ``SLICES``
    tasks, so they can be written by part without another shuffle.
    """
    columns = [c for c in open_rows.columns if c not in SPAN]
    then = open_rows.join(versions, OBJECT_KEY).select(*columns, VERSION, F.struct("valid_from", "copies").alias("span"), F.lit(0).alias("now"))
    now = new_rows.join(versions, OBJECT_KEY).select(*columns, VERSION, F.lit(None).cast("struct<valid_from:int,copies:bigint>").alias("span"), F.lit(1).alias("now"))
    exact = [f"`{f.name}`" for f in new_rows.schema.fields if isinstance(f.dataType, _EXACT) or f.dataType == T.StringType()]
    # Equal rows have the same part and slice, so the rows that are shuffled by these need no shuffle to be grouped.
    place = part * SLICES + F.pmod(F.xxhash64(*exact), F.lit(SLICES)).cast("int")
    met = then.unionByName(now).withColumn("_part", place).repartition("_part").groupBy("_part", *columns).agg(
        F.max(VERSION).alias(VERSION), F.sum("now").alias("now"), F.sort_array(F.collect_list("span")).alias("spans"))
    return (met.withColumn("had", F.expr("aggregate(spans, 0L, (n, s) -> n + s.copies)"))
            .withColumn("spans", F.expr("""transform(spans, (s, i) -> named_struct('from', s.valid_from, 'copies', s.copies, 'stay',
                least(s.copies, greatest(now - aggregate(slice(spans, 1, i), 0L, (n, p) -> n + p.copies), 0L))))"""))
            .withColumn("span", F.explode(F.expr(f"""concat(
                transform(filter(spans, s -> s.stay > 0), s -> named_struct('valid_from', s.from, 'valid_to', cast(null AS int), 'copies', s.stay)),
                transform(filter(spans, s -> s.copies > s.stay), s -> named_struct('valid_from', s.from, 'valid_to', {VERSION}, 'copies', s.copies - s.stay)),
                filter(array(named_struct('valid_from', {VERSION}, 'valid_to', cast(null AS int), 'copies', now - had)), s -> s.copies > 0))""")))
            .select(*columns, *[F.col(f"span.{c}").alias(c) for c in SPAN]))


def rows_at(history: DataFrame, version: int) -> DataFrame:
    """The rows of every object's ``version``, each as often as it was there."""
    valid = history.filter((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
    return valid.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_n", *SPAN)
