"""Unbroken spans of sync runs that use a version, instead of one log row per object and run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshelf.functions.ordering import top_per_key
from snapshelf.sources.schemas import OBJECT_KEY

#: What tells one stored version from another.
PLACE = [*OBJECT_KEY, "curr_schema_name", "curr_table_version"]
SYNC_ACTIONS = ("CREATE", "REFERENCE")


def follow_runs(open_spans: DataFrame, log_rows: DataFrame, runs: DataFrame, last_run: int | None) -> DataFrame:
    """Spans of versions after some more sync runs: ``(version, from_run, to_run)``, ``to_run`` NULL while a span lasts.

    ``open_spans`` are the spans that lasted until ``last_run``, ``log_rows`` the rows of the runs after it,
    and ``runs`` numbers these sync runs from 1 as ``(run_id, n)``.  A run that does not name a version ends its span.
    """
    newest = runs.agg(F.max("n").alias("_newest"))        # exactly one row
    named = log_rows.filter(F.col("action").isin(*SYNC_ACTIONS)).select(*PLACE, "run_id").distinct().join(runs, "run_id")
    marks = (named.select(*PLACE, F.col("run_id").alias("from_run"), F.col("run_id").alias("to_run"), "n")
             .unionByName(open_spans.select(*PLACE, "from_run", F.lit(last_run).cast("long").alias("to_run"), F.lit(0).alias("n"))))
    island = F.col("n") - F.row_number().over(Window.partitionBy(*PLACE).orderBy("n"))
    spans = marks.withColumn("_island", island).groupBy(*PLACE, "_island").agg(
        F.min("from_run").alias("from_run"), F.max("to_run").alias("to_run"), F.max("n").alias("_last"))
    return spans.crossJoin(F.broadcast(newest)).select(
        *PLACE, "from_run", F.when(F.col("_last") < F.col("_newest"), F.col("to_run")).alias("to_run"))


def deciding_rows(log_rows: DataFrame) -> DataFrame:
    """The newest ``CREATE`` row and the first ``DROP`` row of each version: all that later
    syncs and compactions need of them.  Taking them of such rows and newer ones gives the same as of the whole log."""
    created = top_per_key(log_rows.filter("action = 'CREATE'"), PLACE, ["run_id"])
    dropped = top_per_key(log_rows.filter("action = 'DROP'"), PLACE, ["run_id"], largest=False)
    return created.unionByName(dropped)
