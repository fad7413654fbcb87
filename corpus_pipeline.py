"""From raw documents to token ids.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps; ``root``
is the folder of the input tables.  :func:`run` writes what a stage returns before the
next one reads it, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.ordering import require_checkpoint_dir
from snapshelf.llm.mixing import KEEP, describe_topics, mix_documents
from snapshelf.llm.quality import THRESHOLD, fit_quality, quality_score
from snapshelf.llm.repeats import remove_repeats
from snapshelf.llm.similar import similar_documents
from snapshelf.llm.tokens import encode_texts, vocabulary
from snapshelf.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  A null text is judged like an empty one."""
    model = fit_quality(docs, read_table(spark, root, "labels"), metadata=("n_chars",))
    return docs.filter(quality_score(spark, model) >= THRESHOLD)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones: that of smallest id, or any if none has an id.

    It is found again by id and text, as ids can be missing or repeated.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("digest"))
    first = similar_documents(docs, digests=True).groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.id").alias("_id"), F.col("first.digest").alias("_same"))
    marked = docs.withColumn("_digest", F.md5(F.coalesce("text", F.lit(""))))
    return (marked.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_same")), "left_semi")
            .dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that already stand in an earlier document."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return remove_repeats(docs, carry=rest).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are more even.  Null is a source or language like any other; documents without words are kept."""
    mixed = mix_documents(describe_topics(docs, ["source", "lang"]), keep=KEEP)
    kept = mixed.filter("kept").select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to.  A null text has no ids."""
    return encode_texts(docs, vocabulary(), decode=True)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("mixing sources", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    require_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
