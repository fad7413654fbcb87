"""Choosing labelled examples and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a row is kept from training: a stable hash of ``doc_id`` picks one fold; null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def examples(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids (``id``, ``label``), chosen by a hash of the id.

    Rows without an id or label are left out; of repeated ids the greatest label counts.
    """
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
            .groupBy(F.col("doc_id").alias("id")).agg(F.max(column).cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id").limit(limit))
