"""Top-1 per key and global positions without funnelling data into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column | str],
                largest: bool = True) -> DataFrame:
    """Keep, per ``keys``, the row with the largest (or smallest) ``rank`` tuple.

    Implemented as ``max(struct(rank..., rest...))`` in a hash aggregate rather
    than ``row_number`` over a window: the aggregate is combined map-side, so a
    key holding a third of all rows is reduced in every task before the
    shuffle instead of being sorted in a single task.  NULL ranks are lowest.
    Ties on the whole rank tuple are broken by the remaining columns.
    """
    rank_cols = [F.col(r) if isinstance(r, str) else r for r in rank]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(rank_cols)],
                      *[F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(rest)])
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_top"))
    return out.select(*keys, *[F.col(f"_top._c{i}").alias(c) for i, c in enumerate(rest)])


def require_checkpoint_dir(spark) -> None:
    """Checkpoints go to the shared folder the session names in
    ``spark.checkpoint.dir``; take it from the session when the context has
    none yet, and fail clearly when neither names one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints")
    sc.setCheckpointDir(root)


def global_positions(df: DataFrame, order: Sequence[Column], sum_of: str | None = None,
                     position: str = "position", running: str = "running_sum",
                     partitions: int | None = None) -> DataFrame:
    """Add a global 1-based ``position`` in ``order`` and, optionally, the exact
    running sum of the integer column ``sum_of`` up to and including each row.

    ``order`` must be a total order.  Rows are range-partitioned on it, each
    range is numbered by a window over its own partition id (so ranges are
    balanced and no task holds more than its range), and the per-range counts
    and sums -- one row per range, a size bounded by the partition count --
    become offsets that are broadcast back.  Everything stays in the JVM.
    The numbered frame is checkpointed so that both passes see the same
    ranges.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = df.repartitionByRange(max(1, n), *order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(w))
    if sum_of is not None:
        value = F.coalesce(F.col(sum_of).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
        numbered = (numbered.withColumn("_v", value)
                            .withColumn("_local_sum", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    else:
        numbered = numbered.withColumn("_v", F.lit(0).cast("decimal(38,0)")).withColumn("_local_sum", F.col("_v"))
    numbered = numbered.checkpoint(eager=True)
    per_part = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.sum("_v").alias("_tot"))
    # One row per range partition: a window over it is tiny by construction.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid",
                              F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                              F.coalesce(F.sum("_tot").over(before), F.lit(0)).cast("decimal(38,0)").alias("_off_sum"))
    joined = numbered.join(F.broadcast(offsets), "_pid")
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols.append((F.col("_local") + F.col("_off")).cast("long").alias(position))
    if sum_of is not None:
        cols.append((F.col("_local_sum") + F.col("_off_sum")).cast("decimal(38,0)").alias(running))
    return joined.select(*cols)
