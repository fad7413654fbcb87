"""Columns that pass through pandas unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Carried:
    """``columns`` of ``frame`` under names of their own.

    pandas turns integers beside a null into floats, which round large ids.  Integers
    therefore travel with zeros for nulls and a flag that says which they were.
    """

    def __init__(self, frame: DataFrame, columns: Sequence[str]):
        self.inside: list[Column] = []       # to select before the pandas function
        self.back: list[Column] = []         # to select after it
        self.names, kinds = [], []           # columns that the function passes along, and their types
        fields = {f.name: f.dataType for f in frame.schema.fields}
        for i, name in enumerate(columns):
            column, kind = F.col(f"`{name}`"), fields[name]
            whole = isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
            self.inside.append((F.coalesce(column, F.lit(0).cast(kind)) if whole else column).alias(f"_c{i}"))
            kinds.append(f"_c{i} {kind.simpleString()}")
            self.names.append(f"_c{i}")
            if whole:
                self.inside.append(column.isNull().alias(f"_n{i}"))
                kinds.append(f"_n{i} boolean")
                self.names.append(f"_n{i}")
            self.back.append((F.when(~F.col(f"_n{i}"), F.col(f"_c{i}")) if whole else F.col(f"_c{i}")).alias(name))
        self.kinds = ", ".join(kinds)
