"""How far the sources of each language differ in the words they use.

For each source, terms with the same number of occurrences share a set of bits, one bit for each term.  The
bits that two such sets have in common count the terms that one source uses c times
and the other d times.  All these terms differ by the same amount, so one product gives their
part of the distance.  The set for terms that a source never uses is the complement of its others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshelf.functions.ordering import global_positions
from snapshelf.llm.blocks import written
from snapshelf.llm.words import chunks, split_words
from snapshelf.sources.tables import read_table

#: Documents of a language that must hold a term for it to count.
LEAST = 30
#: Occurrences added to each term, and the whole that shares are parts of.
ADDED, WHOLE = 5, 1_000_000_000
#: Terms listed for each source.
LISTED = 50
#: Words of 64 bits that one task compares at a time, and sets compared in one product.
WORDS, SETS = 16, 1024
#: Characters counted together.
_TEXT = 4 << 20

#: ASCII bytes other than letters part the terms.
_BREAKS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents that have it, by language and source."""
    for batch in batches:
        for part in chunks(batch["text"], _TEXT):
            frame = batch[part]
            w = split_words([t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in frame["text"]], _BREAKS)
            if not len(w.hashes):
                continue
            group, names = pd.factorize(pd.MultiIndex.from_frame(frame[["lang", "source"]]))
            _, at, term = np.unique(w.hashes, return_index=True, return_inverse=True)
            cell = group[w.text_of] * len(at) + term
            order = np.argsort(cell, kind="stable")      # words of one document stay together
            cell, text = cell[order], w.text_of[order]
            first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            new = np.concatenate(([True], (cell[1:] != cell[:-1]) | (text[1:] != text[:-1])))
            raw = w.data.tobytes()
            terms = np.array([raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(w.starts[at].tolist(), w.ends[at].tolist(), strict=True)], object)
            where = cell[first] // len(at)
            yield pd.DataFrame({"lang": names.get_level_values(0).to_numpy()[where], "source": names.get_level_values(1).to_numpy()[where],
                                "term": terms[cell[first] % len(at)], "n": np.diff(np.append(first, len(cell))),
                                "docs": np.add.reduceat(new.astype(np.int64), first)})


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total``, in parts of a thousand million, rounded down, plus one."""
    whole = F.lit(WHOLE).cast("decimal(19,0)") * (n + ADDED).cast("decimal(19,0)")
    return F.call_function("div", whole, (total + ADDED * terms).cast("decimal(19,0)")) + 1


def _compare_sets(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all pairs of sources over a few words of bits.

    Rows without a ``word`` name each source of the language with the share of a term it never uses.
    """
    unused = rows[rows["word"].isna()].sort_values("source", ignore_index=True)
    used = rows[rows["word"].notna()]
    place = np.searchsorted(unused["source"].to_numpy(object), used["source"].to_numpy(object))
    bits, share, word = used["bits"].to_numpy(np.int64).view(np.uint64), used["share"].to_numpy(np.int64), used["word"].to_numpy(np.int64)
    n = len(unused)
    total = np.zeros((n, n), np.int64)
    for w in np.unique(word):
        mine = word == w
        rest = np.full(n, np.bitwise_or.reduce(bits[mine]))
        np.bitwise_and.at(rest, place[mine], ~bits[mine])
        source = np.concatenate([np.arange(n), place[mine]])
        order = np.argsort(source, kind="stable")
        source, b, s = source[order], np.concatenate([rest, bits[mine]])[order], np.concatenate([unused["share"].to_numpy(np.int64), share[mine]])[order]
        for i in range(0, len(b), SETS):
            rows_of, top = np.unique(source[i:i + SETS], return_index=True)
            for j in range(i, len(b), SETS):
                common = np.bitwise_count(b[i:i + SETS, None] & b[None, j:j + SETS]) * np.abs(s[i:i + SETS, None] - s[None, j:j + SETS])
                columns, left = np.unique(source[j:j + SETS], return_index=True)
                total[np.ix_(rows_of, columns)] += np.add.reduceat(np.add.reduceat(common, top, axis=0), left, axis=1)
    a, b = np.triu_indices(n, 1)
    # A tile on the diagonal holds each pair of its sources twice, once on either side.
    names = unused["source"].to_numpy(object)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": total[a, b]})


def compare_sources(documents: DataFrame, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A term is a run of letters and characters beyond ASCII, with A to Z in lower case.
    Those in at least ``least`` documents of a language count there.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``: for the part ``pair`` the summed difference of shares
    to each other source, for ``term`` up to ``listed`` terms that the source uses more than its language does, by how much.

    Null texts, languages and sources are read as ''.  A source without terms is compared
    like any other; without terms in a whole language, all distances are 0.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, the counts of a term's sources meet in one place, where its documents are added up too.
    cells = (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term"))).filter(F.col("docs") >= least))
    cells = written(cells.select("lang", "term", "source", "n"), "terms")
    terms = cells.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    langs = terms.groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count("*").alias("terms"))
    groups = written(docs.select("lang", "source").distinct()
                     .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                     .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"]), "sources")

    placed = global_positions(terms, [F.col("lang"), F.col("all").desc(), F.col("term")]).withColumn("position", F.col("position") - 1)
    # The terms grow with the texts and take far more memory than their files suggest, so they must not be broadcast.
    shares = (cells.join(placed.hint("merge"), ["lang", "term"]).join(groups, ["lang", "source"])
              .select("lang", "source", "term", "position", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                      _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual")))

    word = F.shiftright("position", 6)
    sets = (shares.groupBy("lang", F.floor(word / WORDS).alias("part"), word.alias("word"), "source", "share")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("position") % 64).cast("int"))).alias("bits")))
    nothing = (groups.filter("terms > 0").join(sets.select("lang", "part").distinct(), "lang")
               .select("lang", "part", F.lit(None).cast("long").alias("word"), "source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"), F.lit(0).cast("long").alias("bits")))
    apart = (sets.unionByName(nothing).groupBy("lang", "part").applyInPandas(_compare_sets, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(both, ["lang", "source", "item"], "left").fillna(0, ["value"]))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    told = shares.filter("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
            .unionByName(told.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= listed)))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents."""
    return compare_sources(read_table(spark, root, "documents"))
