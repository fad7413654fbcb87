"""Distances between sources equal sums over all terms, one by one."""

import random
import re
from collections import Counter, defaultdict

from snapshelf.llm.divergence import compare_sources

SCHEMA = "text string, lang string, source string, word int, share string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, listed):
    counts, docs = defaultdict(Counter), Counter()
    for text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs.update((lang or "", t) for t in set(terms))
    out = []
    for lang, source in counts:
        kept = [t for (other, t), n in docs.items() if other == lang and n >= least]
        every = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        mine, usual = shares(counts[lang, source]), shares(every)
        pairs = [(-sum(abs(mine[t] - p) for t, p in shares(c).items()), s.encode()) for (other, s), c in counts.items() if other == lang and s != source]
        terms = [(usual[t] - mine[t], t.encode()) for t in kept if counts[lang, source][t] and mine[t] > usual[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, listed)):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_matches_sums_over_all_terms(spark):
    rng = random.Random(3)
    # Made-up words; some sources prefer some of them, and one holds a third of all texts.
    words = [a + b for a in ("the", "Zug", "été", "ab-", "x") for b in ("", "a", "É", "q", "ss", "n", "日", "lo", "w", "y", "ion", "ed", "ing", "er", "un")]
    rows = []
    for i in range(400):
        source = "hot" if i % 3 == 0 else f"s{i % 7}"
        own = words[i % 7 * 8:] + words[:5]
        rows.append((" ".join(rng.choices(own, k=rng.randrange(60))), "en" if i % 5 else None, source, i, "x"))
    rows += [(None, None, None, None, None), ("", "en", "silent", 1, ""), ("rare", "qq", "a", 1, ""), ("rare", "qq", "b", 1, ""), ("the " * 50_000, "en", None, 1, ""), rows[0], rows[0]]
    got = sorted(map(tuple, compare_sources(spark.createDataFrame(rows, SCHEMA), 12, 9).collect()))
    assert got == expected(rows, 12, 9)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_are_not_broadcast(spark, capsys):
    compare_sources(spark.createDataFrame([("the Zug", "en", "a", 1, ""), ("the", "en", "b", 1, "")], SCHEMA), 1).explain()
    joins = re.findall(r"(\w+Join) \[lang#\d+L?, term#", capsys.readouterr().out)
    assert joins and set(joins) == {"SortMergeJoin"}
