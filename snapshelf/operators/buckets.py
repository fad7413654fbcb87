"""Splitting a list of objects into groups of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.ordering import global_positions

#: Bytes per gigabyte in the cost formula.
GB = 1_000_000_000


def balanced_buckets(objects: DataFrame, weight: int = 8, min_items: int = 16, max_buckets: int = 4,
                     size: str = "bytes", keys: tuple[str, ...] = ("object_schema", "object_name")) -> DataFrame:
    """Contiguous groups of about equal cost, smallest objects first.

    Cost of an object is ``weight * gb + 1`` (a gigabyte costs as much as
    ``weight`` objects' fixed overhead).  With ``n`` objects, ``k =
    min(ceil(n / min_items), max_buckets)`` and ``r`` the 1-based position::

        bucket = floor((weight * running_gb + r) / (weight * total_gb + 1 + n) * k) + 1

    evaluated exactly in integers (bytes, not rounded gigabytes).  The running
    sum is computed per range partition and offset, never in one task.
    """
    b = objects.select(*keys, F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_b"))
    totals = b.agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_b"), F.lit(0)).alias("_tot"))
    pos = global_positions(b, [F.col("_b").asc(), *[F.col(k).asc() for k in keys]],
                           sum_of="_b", position="_r", running="_run")
    dec = "decimal(38,0)"
    k = F.least(F.ceil(F.col("_n") / F.lit(min_items)), F.lit(max_buckets)).cast(dec)
    num = k * (F.lit(weight).cast(dec) * F.col("_run").cast(dec) + F.col("_r").cast(dec) * F.lit(GB).cast(dec))
    den = (F.lit(weight).cast(dec) * F.col("_tot").cast(dec)
           + (F.lit(1).cast(dec) + F.col("_n").cast(dec)) * F.lit(GB).cast(dec))
    # ``totals`` is a global aggregate: exactly one row, so the broadcast is bounded.
    return (pos.crossJoin(F.broadcast(totals))
               .select(*keys, num.alias("_num"), den.alias("_den"))
               .select(*keys, (F.expr("_num div _den") + 1).cast("int").alias("bucket")))


def fixed_batches(objects: DataFrame, group: str = "object_schema", order: str = "object_name",
                  size: int = 16) -> DataFrame:
    """Consecutive batches of at most ``size`` objects within each group
    (ordered by ``order`` in code-point order), numbered from 0, with the
    number of objects per batch.

    Objects get one global position in ``(group, order)`` order (range
    partitioned, never one task per group); a group's rank is its position
    minus the group's first position, so a group holding a third of all
    objects is still numbered by many tasks.
    """
    pos = global_positions(objects.select(group, order), [F.col(group).asc(), F.col(order).asc()],
                           position="_pos")
    first = pos.groupBy(group).agg(F.min("_pos").alias("_first"))
    numbered = pos.join(first, group).select(
        group, F.floor((F.col("_pos") - F.col("_first")) / size).cast("int").alias("batch"))
    return numbered.groupBy(group, "batch").agg(F.count(F.lit(1)).alias("items"))
