"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is reduced to signed sums and written once; totals are the sums
over all batches, so no document is read again.  Each write goes to a folder of its
own below the batch's name and counts only when complete; if a batch is sent again, or
two attempts of it finish, one of them counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.llm.tokens import encode_texts
from snapshelf.sources.files import exists, list_dirs

KEYS = ("source", "lang", "version")
_SUMS = "source string, lang string, version string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``words`` and ``tokens`` of each row; a null text has none.

    ``tokenizer`` is the text of a tokenizer file; tokens are counted as :func:`encode_texts` returns them.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")
    coded = encode_texts(documents.withColumn("words", words), tokenizer, carry=["source", "lang", "words"])
    return coded.select("doc_id", "source", "lang", "words", (F.octet_length("ids") / 4).cast("long").alias("tokens"))


def inserted(rows: DataFrame) -> DataFrame:
    """Changes that add ``rows`` (source, lang, version, tokens)."""
    return rows.select(*KEYS, F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), F.lit(1).alias("sign"))


def deleted(rows: DataFrame) -> DataFrame:
    """Changes that take ``rows``, as they were counted, away."""
    return inserted(rows).withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, for instance by those of another tokenizer version."""
    return deleted(before).union(inserted(after))


class TokenLedger:
    """Totals below the folder ``root``; nothing in it is ever changed or removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _complete(self, batch: str) -> list[str]:
        folder = f"{self.root}/{batch}"
        return [f"{folder}/{a}" for a in list_dirs(self.spark, folder) if exists(self.spark, f"{folder}/{a}/_SUCCESS")]

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes under the name ``batch``; False, and no effect, if it is there already."""
        if self._complete(batch):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.write.parquet(f"{self.root}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and version; groups that are back at zero are left out."""
        paths = [done[0] for batch in list_dirs(self.spark, self.root) if (done := self._complete(batch))]
        rows = self.spark.read.schema(_SUMS).parquet(*paths) if paths else self.spark.createDataFrame([], _SUMS)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 OR tokens <> 0")
