"""Content of objects: digests, profiles, row-level differences, distinct counts.

Source and stored content are *long* tables: every row carries its object's
key, so one grouped aggregation profiles all objects at once instead of one
job per object, and a hot object is pre-aggregated in every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.fingerprint import (digest_aggregates, digest_from_aggregates, empty_digest,
                                             grouped_fingerprint, row_hashes, table_fingerprint)
from snapshelf.sources.schemas import OBJECT_KEY
from snapshelf.sources.tables import user_objects

#: Column that numbers stored versions in a long table of stored rows.
VERSION_COLUMN = "table_version"


def content_columns(rows: DataFrame) -> list[str]:
    """The columns a digest covers: key and payload, never the version number."""
    return [c for c in rows.columns if c != VERSION_COLUMN]


def payload_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in OBJECT_KEY and c != VERSION_COLUMN]


def object_digests(rows: DataFrame, by: Sequence[str] = tuple(OBJECT_KEY)) -> DataFrame:
    """Per group: ``row_count`` and ``fingerprint`` over the content columns."""
    return grouped_fingerprint(rows, list(by), content_columns(rows))


def latest_rows(stored_rows: DataFrame) -> DataFrame:
    """The rows of each object's newest version.

    The list of newest versions, one row per object, goes to every task, so the rows are not shuffled.
    """
    latest = stored_rows.groupBy(*OBJECT_KEY).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    return stored_rows.join(F.broadcast(latest), [*OBJECT_KEY, VERSION_COLUMN], "left_semi")


def object_fingerprints(source_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Per object on either side: counts and digests of source and stored rows,
    computed alike, NULL digest where the object is absent."""
    src = object_digests(source_rows).select(*OBJECT_KEY, F.col("row_count").alias("source_count"),
                                             F.col("fingerprint").alias("source_fingerprint"))
    tgt = object_digests(stored_rows.drop(VERSION_COLUMN)).select(
        *OBJECT_KEY, F.col("row_count").alias("stored_count"), F.col("fingerprint").alias("stored_fingerprint"))
    return (src.join(tgt, OBJECT_KEY, "full")
               .select(*OBJECT_KEY, F.coalesce("source_count", F.lit(0)).alias("source_count"),
                       F.coalesce("stored_count", F.lit(0)).alias("stored_count"),
                       "source_fingerprint", "stored_fingerprint"))


def target_profile(stored_rows: DataFrame) -> DataFrame:
    """Per stored version: row count and digest, computed as for the source."""
    return grouped_fingerprint(stored_rows, OBJECT_KEY + [VERSION_COLUMN], content_columns(stored_rows))


def catalog_inventory(catalog: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Each listed table and view outside the system schema, with its actual
    row count (0 without rows); unlisted rows are ignored."""
    counts = source_rows.groupBy(*OBJECT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (user_objects(catalog).join(counts, OBJECT_KEY, "left")
            .select("object_type", *OBJECT_KEY, "bytes", F.coalesce("_n", F.lit(0)).alias("row_count"),
                    "last_altered"))


def source_profile(catalog: DataFrame, source_rows: DataFrame, database: str,
                   unfingerprinted_schemas: Sequence[str] = ()) -> DataFrame:
    """Profile of every listed object: digest (NULL where fingerprinting is
    off; the empty digest for objects without rows), size, rows, last change."""
    cols = content_columns(source_rows)
    prof = source_rows.groupBy(*OBJECT_KEY).agg(*digest_aggregates(source_rows.schema, cols)).select(
        *OBJECT_KEY, F.col("_fp_n").alias("_n"), digest_from_aggregates(source_rows.schema, cols).alias("_fp"))
    off = F.col("object_schema").isin(*unfingerprinted_schemas) if unfingerprinted_schemas else F.lit(False)
    return (user_objects(catalog).join(prof, OBJECT_KEY, "left")
            .select(F.lit(database).alias("database_name"), *OBJECT_KEY,
                    F.when(off, F.lit(None).cast("string"))
                     .otherwise(F.coalesce("_fp", empty_digest(source_rows.schema, cols))).alias("fingerprint"),
                    F.col("last_altered").alias("last_commit_ts"), "bytes",
                    F.coalesce("_n", F.lit(0)).alias("row_count")))


def row_diff(source_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Exact multiset difference of whole rows per object.

    Both sides are unioned with a +1/-1 sign and grouped by every column (NULLs
    group together): one shuffle, combined map-side, and skew-safe because
    the group key is the whole row, not the object.  Rows whose net count is
    not zero are reported on the side that holds the extra copies.
    """
    cols = content_columns(source_rows)
    signed = (source_rows.select(*cols, F.lit(1).alias("_s"))
              .unionByName(stored_rows.select(*cols, F.lit(-1).alias("_s"))))
    net = signed.groupBy(*cols).agg(F.sum("_s").alias("_net")).filter(F.col("_net") != 0)
    return net.select(*OBJECT_KEY,
                      F.when(F.col("_net") > 0, F.lit("source")).otherwise(F.lit("stored")).alias("side"),
                      F.abs("_net").cast("long").alias("copies"),
                      *[c for c in cols if c not in OBJECT_KEY])


def object_change_summary(source_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Per object on either side: row counts and the size of the change."""
    s = source_rows.groupBy(*OBJECT_KEY).agg(F.count(F.lit(1)).alias("source_count"))
    t = stored_rows.groupBy(*OBJECT_KEY).agg(F.count(F.lit(1)).alias("stored_count"))
    d = (row_diff(source_rows, stored_rows.drop(VERSION_COLUMN)).groupBy(*OBJECT_KEY).agg(
        F.sum(F.when(F.col("side") == "source", F.col("copies")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("side") == "stored", F.col("copies")).otherwise(0)).alias("removed")))
    j = s.join(t, OBJECT_KEY, "full").join(d, OBJECT_KEY, "left")
    added = F.coalesce("added", F.lit(0)).cast("long")
    removed = F.coalesce("removed", F.lit(0)).cast("long")
    status = (F.when(F.col("stored_count").isNull(), F.lit("new"))
               .when(F.col("source_count").isNull(), F.lit("gone"))
               .when(added + removed > 0, F.lit("changed")).otherwise(F.lit("same")))
    return j.select(*OBJECT_KEY, F.coalesce("source_count", F.lit(0)).alias("source_count"),
                    F.coalesce("stored_count", F.lit(0)).alias("stored_count"),
                    added.alias("added"), removed.alias("removed"), status.alias("status"))


def column_changes(source_rows: DataFrame, stored_rows: DataFrame, row_key: str) -> DataFrame:
    """Per object on both sides and column: blank values of each side, and how many rows revised the column.

    Rows are paired by ``row_key`` where it occurs once on each side (``paired_keys``); NULL differs
    from every value but not from NULL.  ``stored_rows`` holds one version of each object.  All columns
    are compared in one pass, grouped by row key first, so no task gets all rows of a large object.
    """
    columns = [c for c in payload_columns(source_rows) if c != row_key]
    keys, values = [*OBJECT_KEY, row_key], F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    sides = {"source": source_rows, "stored": stored_rows}
    tagged = [df.select(*keys, F.lit(side).alias("_side"), values.alias("_row")) for side, df in sides.items()]
    of = {side: F.col("_side") == side for side in sides}
    by_key = tagged[0].unionByName(tagged[1]).groupBy(*keys).agg(
        *[F.count_if(on).alias(f"{side}_n") for side, on in of.items()],
        *[F.first(F.when(on, F.col("_row")), ignorenulls=True).alias(side) for side, on in of.items()],
        *[F.count_if(on & F.col(f"_row.c{i}").isNull()).alias(f"{side}_{i}") for side, on in of.items() for i in range(len(columns))])
    paired = (F.col("source_n") == 1) & (F.col("stored_n") == 1)
    totals = by_key.groupBy(*OBJECT_KEY).agg(
        F.sum("source_n").alias("source_n"), F.sum("stored_n").alias("stored_n"), F.count_if(paired).alias("paired_keys"),
        *[F.sum(f"{side}_{i}").alias(f"{side}_{i}") for side in sides for i in range(len(columns))],
        *[F.count_if(paired & ~F.col(f"source.c{i}").eqNullSafe(F.col(f"stored.c{i}"))).alias(f"revised_{i}") for i in range(len(columns))])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"stored_{i}").alias("stored_nulls"), F.col(f"source_{i}").alias("source_nulls"),
                                    "paired_keys", F.col(f"revised_{i}").alias("revised")) for i, c in enumerate(columns)])
    return totals.filter("source_n > 0 AND stored_n > 0").select(*OBJECT_KEY, F.inline(per_column))


def approx_distinct_rows(source_rows: DataFrame) -> DataFrame:
    """Per object: row count and an estimate of distinct whole rows.

    Every row is reduced to a hash that goes into a theta sketch of 4096 entries:
    one scan, bounded memory, merged map-side.  The sketch is exact up to that many
    distinct rows.  The estimate is capped at the row count.
    """
    row = F.xxhash64(*row_hashes(source_rows.schema, content_columns(source_rows)))
    return (source_rows.select(*OBJECT_KEY, row.alias("_row")).groupBy(*OBJECT_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(F.theta_sketch_agg("_row", 12)).alias("_n"))
            .select(*OBJECT_KEY, "rows", F.least("_n", "rows").cast("long").alias("distinct_estimate")))


def table_digests(tables: Mapping[tuple[str, str], DataFrame], batch: int = 16) -> DataFrame:
    """Row count and digest of many differently shaped tables, keyed by
    ``(object_schema, object_name)``.

    Each table is one global aggregate (one row); tables are evaluated
    ``batch`` at a time as one union job, which bounds the plan size however
    many tables there are.  Only one row per table reaches the driver.
    """
    items = list(tables.items())
    if not items:
        raise ValueError("no tables to profile")
    spark = items[0][1].sparkSession
    out = []
    for start in range(0, len(items), batch):
        parts = [table_fingerprint(df).select(F.lit(s).alias("object_schema"), F.lit(n).alias("object_name"),
                                              "row_count", "fingerprint")
                 for (s, n), df in items[start:start + batch]]
        out.extend(reduce(DataFrame.unionByName, parts).collect())
    return spark.createDataFrame(out, "object_schema string, object_name string, row_count long, fingerprint string")
