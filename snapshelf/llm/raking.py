"""Raking of a table of cells, for mixtures with too many cells for one machine.

A raked cell's scale is the product of one factor per dimension, so only the factors change from sweep to
sweep.  Each update is a sum of the cells by one dimension; nothing but single numbers reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_key(value: Column) -> Column:
    """A dimension's value as a string that is never null, so that null is a value like any other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _scaled(cells: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    """``cells`` with ``scale``, the product of the factors of their values; 0 if one has none."""
    for d, table in factors.items():
        cells = cells.join(table.select(d, F.col("factor").alias(f"_{d}")), d, "left")
    product = reduce(lambda a, b: a * b, [F.coalesce(f"_{d}", F.lit(0.0)) for d in factors], F.lit(1.0))
    return cells.withColumn("scale", product).drop(*[f"_{d}" for d in factors])


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-6, sweeps: int = 1000) -> DataFrame:
    """Add to ``cells`` the ``scale`` that brings the shares of their ``tokens`` to the ``targets``.

    ``targets`` gives a table of values and their ``share`` for each dimension, a column of ``cells``
    without nulls.  Values without tokens can't be reached and leave their share to the others.
    Targets that contradict each other raise an error.
    """
    wanted = {d: t.filter("share > 0") for d, t in targets.items()}
    # Dimensions whose targets name no value with tokens are left as they are.
    wanted = {d: t for d, t in wanted.items() if not cells.filter("tokens > 0").join(t, d, "left_semi").isEmpty()}
    used = reduce(lambda c, d: c.join(wanted[d], d, "left_semi"), wanted, cells.filter("tokens > 0")).checkpoint()
    total = used.agg(F.sum("tokens")).first()[0] or 0.0
    factors = {}
    for d, t in wanted.items():
        reached = t.join(used, d, "left_semi").checkpoint()
        whole = reached.agg(F.sum("share")).first()[0] or 1.0
        factors[d] = reached.select(d, (F.col("share") / whole * total).alias("want"), F.lit(1.0).alias("factor"))
    gap = 0.0
    for _ in range(sweeps if total else 0):
        gap = 0.0
        for d, old in factors.items():
            sums = (_scaled(used, {e: f for e, f in factors.items() if e != d}).groupBy(d).agg(F.sum(F.col("tokens") * F.col("scale")).alias("now"))
                    .join(old, d).select(d, "want", (F.col("want") / F.col("now")).alias("factor"), F.abs(F.col("now") * F.col("factor") - F.col("want")).alias("gap")))
            factors[d] = sums.checkpoint()
            gap = max(gap, factors[d].agg(F.max("gap")).first()[0] / total)
        if gap <= tolerance:
            break
    else:
        if total:
            raise ValueError(f"the target shares contradict each other: after {sweeps} sweeps they are missed by up to {gap:.2g}")
    return _scaled(cells, factors)


def level_table(cells: DataFrame, keep: float) -> float:
    """Factor of ``scale`` at which the ``cells``, none more than whole, keep the share ``keep`` of all ``tokens``.

    What is kept grows ever more slowly with the factor, so Newton's steps from below never overshoot and end after a few.
    """
    if not 0 < keep <= 1:
        raise ValueError("the share to keep must be above 0 and at most 1")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    factor = 0.0
    while True:
        full = F.col("scale") * factor >= 1
        whole, part = cells.filter("scale > 0").agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("tokens") * F.col("scale")))).first()
        if not part:
            return factor or 1.0
        better = (keep * total - (whole or 0.0)) / part
        if better <= factor * (1 + 1e-12):
            return factor
        factor = better


def rake_cells(cells: DataFrame, dimensions: Sequence[str], targets: Mapping[str, DataFrame], keep: float | None) -> DataFrame:
    """``wanted`` for each of ``cells``: the scale that meets the targets and the level; 1 for cells without tokens."""
    scaled = rake_table(cells, targets).select(*dimensions, "tokens", "scale").checkpoint()
    factor = level_table(scaled, keep) if keep is not None else 1 / max(scaled.filter("tokens > 0").agg(F.max("scale")).first()[0] or 0.0, 1e-300)
    return scaled.select(*dimensions, F.when(F.col("tokens") > 0, F.col("scale") * factor).otherwise(1.0).alias("wanted"))
