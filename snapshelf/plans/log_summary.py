"""A short summary of an object log that grows by one row per object and run.

    <root>/spans/      per version, the unbroken spans of sync runs that use it
    <root>/deciding/   per version, the log rows that tell when it was made and dropped
    <root>/runs/       the runs that the summary holds; written last, as the commit of a step

Each step reads only runs that are newer than those it holds, and writes only the parts with
versions that came, went or were dropped.  A version that stays in use costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshelf.operators.spans import PLACE, SYNC_ACTIONS, deciding_rows, follow_runs
from snapshelf.plans.keyed import KeyedTable
from snapshelf.sources.schemas import OBJECT_KEY, OBJECT_LOG

_SPANS = T.StructType([*[f for f in OBJECT_LOG.fields if f.name in PLACE], T.StructField("from_run", T.LongType()), T.StructField("to_run", T.LongType())])
_RUNS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("is_sync", T.BooleanType())])


class LogSummary:
    """The summary under ``root``.  Runs are added in the order of their ids, as a store commits them."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        self._spans = KeyedTable(spark, f"{root}/spans", _SPANS, OBJECT_KEY, parts, F.col("to_run").isNotNull())
        self._deciding = KeyedTable(spark, f"{root}/deciding", OBJECT_LOG, OBJECT_KEY, parts)
        self._runs = KeyedTable(spark, f"{root}/runs", _RUNS, ["run_id"], 1)

    def _next(self) -> int:
        return (self._runs.last_step() or 0) + 1

    def runs(self) -> DataFrame:
        """The runs that the summary holds, one row each."""
        return self._runs.read()

    def through(self) -> int | None:
        """The newest run that the summary holds."""
        return self.runs().agg(F.max("run_id")).collect()[0][0]

    def _last_sync(self) -> int | None:
        return self.runs().filter("is_sync").agg(F.max("run_id")).collect()[0][0]

    def extend(self, object_log: DataFrame) -> int:
        """Add the runs of ``object_log`` that are newer than those held; returns how many there were.

        A stopped call can be repeated: readers see its step only after all of it is written.
        """
        through, last, step = self.through(), self._last_sync(), self._next()
        rows = object_log if through is None else object_log.filter(F.col("run_id") > through)
        new = rows.groupBy("run_id").agg(F.max(F.col("action").isin(*SYNC_ACTIONS)).alias("is_sync")).orderBy("run_id").collect()
        if not new:
            return 0
        syncs = [(r["run_id"], n) for n, r in enumerate((r for r in new if r["is_sync"]), 1)]
        if syncs:
            # Spans that ended are in a part of their own, which is not read here.
            lasting = self._spans.read(range(self._spans.parts), step)
            spans = follow_runs(lasting, rows, self.spark.createDataFrame(syncs, "run_id long, n int"), last)
            begun = F.lit(True) if last is None else F.col("from_run") > last
            parts = self._spans.parts_of(spans.filter(F.col("to_run").isNotNull() | begun))
            self._spans.replace(self._spans.within(spans, parts), parts, step)
        fresh = rows.filter(F.col("action").isin("CREATE", "DROP"))
        parts = self._deciding.parts_of(fresh)
        self._deciding.replace(deciding_rows(self._deciding.read(parts, step).unionByName(fresh.select(*OBJECT_LOG.names))), parts, step)
        self._runs.replace(self.runs().unionByName(self.spark.createDataFrame(new, _RUNS)), [0], step)
        return len(new)

    def spans(self) -> DataFrame:
        """One row per version and unbroken span of sync runs that use it, with the run that dropped the version.

        The rows with ``from_run <= r <= to_run`` are the manifest of sync run ``r``.
        """
        drops = self._deciding.read(before=self._next()).filter("action = 'DROP'").select(*PLACE, F.col("run_id").alias("dropped_run"))
        spans = self._spans.read(before=self._next())
        return (spans.withColumn("to_run", F.coalesce("to_run", F.lit(self._last_sync()).cast("long")))
                .join(drops, PLACE, "left").select(*PLACE, "from_run", "to_run", "dropped_run"))

    def short_log(self, keep: int = 0) -> DataFrame:
        """Log rows that stand for the whole log wherever versions, not runs, are asked for: the deciding
        rows of each version and, for the ``keep`` newest sync runs, which versions they use.

        ``latest_versions`` and ``live_versions`` return the same from these rows as from the whole log, and
        so does ``expired_versions`` for up to ``keep`` retained runs.  Newer log rows can be added to them.
        """
        deciding = self._deciding.read(before=self._next())
        newest = self.runs().filter("is_sync").orderBy(F.col("run_id").desc()).limit(keep).select("run_id")
        spans = self.spans().select(*PLACE, "from_run", "to_run")
        used = (spans.join(F.broadcast(newest), F.col("run_id").between(F.col("from_run"), F.col("to_run")))
                .select(*PLACE, "run_id", F.lit("REFERENCE").alias("action")))
        return deciding.unionByName(used, allowMissingColumns=True)
