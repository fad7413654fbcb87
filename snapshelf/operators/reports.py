"""History reports over the object log: churn, savings and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.ordering import top_per_key
from snapshelf.functions.timefmt import epoch_ms_to_ts, utc_date
from snapshelf.operators.versions import VERSION_KEY, create_rows, distinct_log, live_versions
from snapshelf.sources.schemas import OBJECT_KEY


def run_summary(object_log: DataFrame) -> DataFrame:
    """Per sync run: objects created, reused and first seen, bytes copied
    against the bytes of a full copy, and versions dropped by the compaction
    that followed it (before the next sync)."""
    log = distinct_log(object_log)
    is_c = F.col("action") == "CREATE"
    per = (log.filter(F.col("action").isin("CREATE", "REFERENCE")).groupBy("run_id").agg(
        F.count_if(is_c).alias("created"), F.count_if(F.col("action") == "REFERENCE").alias("referenced"),
        F.count_if(is_c & (F.col("curr_table_version") == 1)).alias("first_seen"),
        F.coalesce(F.sum(F.when(is_c, F.col("target_bytes"))), F.lit(0)).cast("long").alias("copied_bytes"),
        F.coalesce(F.sum("target_bytes"), F.lit(0)).cast("long").alias("total_bytes")))
    comps = (log.filter(F.col("action") == "DROP").groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("_dropped")))
    # One row per sync run or compaction: a small series ordered by run id.
    series = (per.select("run_id", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_dropped"))
              .unionByName(comps.select("run_id", F.lit(1).alias("_kind"), "_dropped")))
    w = Window.orderBy("run_id", "_kind")
    nxt = series.select("run_id", "_kind", F.lead("_kind").over(w).alias("_nk"),
                        F.lead("_dropped").over(w).alias("_nd")).filter(F.col("_kind") == 0)
    dropped = F.when(F.col("_nk") == 1, F.col("_nd")).otherwise(F.lit(0)).cast("long")
    return (per.join(nxt, "run_id", "left")
               .select("run_id", "created", "referenced", "first_seen", "copied_bytes", "total_bytes",
                       F.when(F.col("total_bytes") == 0, F.lit(None).cast("double"))
                        .otherwise(1 - F.col("copied_bytes") / F.col("total_bytes")).alias("saved_share"),
                       dropped.alias("dropped")))


def _distinct_creates(object_log: DataFrame) -> DataFrame:
    return distinct_log(object_log.filter(F.col("action") == "CREATE"))


def change_frequency(object_log: DataFrame) -> DataFrame:
    """Per object: versions created, first and last copy, mean days between."""
    c = _distinct_creates(object_log)
    g = c.groupBy(*OBJECT_KEY).agg(F.count_distinct("curr_table_version").alias("versions"),
                                   F.min("request_ts").alias("first_copy"), F.max("request_ts").alias("last_copy"))
    days = (F.unix_micros("last_copy") - F.unix_micros("first_copy")).cast("double") / F.lit(86400e6)
    return g.select(*OBJECT_KEY, "versions", "first_copy", "last_copy",
                    F.when(F.col("versions") > 1, days / (F.col("versions") - 1)).alias("mean_gap_days"))


def top_churn_objects(object_log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` objects copied most often (then most bytes copied)."""
    c = _distinct_creates(object_log)
    g = c.groupBy(*OBJECT_KEY).agg(F.count_distinct("curr_table_version").alias("versions"),
                                   F.coalesce(F.sum("target_bytes"), F.lit(0)).cast("long").alias("copied_bytes"))
    order = [F.col("versions").desc(), F.col("copied_bytes").desc(), F.col("object_schema").asc(),
             F.col("object_name").asc()]
    best = g.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *OBJECT_KEY, "versions", "copied_bytes")


def schema_daily_changes(object_log: DataFrame) -> DataFrame:
    """Per source schema and UTC day of the run: copies, and the running total."""
    c = _distinct_creates(object_log)
    g = c.groupBy("object_schema", utc_date(epoch_ms_to_ts(F.col("run_id"))).alias("day")).agg(
        F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("object_schema").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cumulative", F.sum("copies").over(w).cast("long"))


def storage_by_namespace(object_log: DataFrame) -> DataFrame:
    """Live versions and bytes per dated schema of the store."""
    return live_versions(object_log).groupBy("curr_schema_name").agg(
        F.count(F.lit(1)).alias("versions"), F.coalesce(F.sum("target_bytes"), F.lit(0)).cast("long").alias("bytes"))


def object_growth(object_log: DataFrame) -> DataFrame:
    """Per object: size and rows of its first and latest copies, and the ratio."""
    c = create_rows(object_log).select(*VERSION_KEY, "target_bytes", "target_row_count")
    first = top_per_key(c, OBJECT_KEY, [F.col("curr_table_version")], largest=False).select(
        *OBJECT_KEY, F.col("target_bytes").alias("first_bytes"), F.col("target_row_count").alias("first_rows"))
    last = top_per_key(c, OBJECT_KEY, [F.col("curr_table_version")]).select(
        *OBJECT_KEY, F.col("target_bytes").alias("latest_bytes"), F.col("target_row_count").alias("latest_rows"))
    j = first.join(last, OBJECT_KEY)
    return j.select(*OBJECT_KEY, "first_bytes", "latest_bytes", "first_rows", "latest_rows",
                    F.when(F.col("first_bytes") == 0, F.lit(None).cast("double"))
                     .otherwise(F.col("latest_bytes") / F.col("first_bytes")).alias("byte_ratio"))
