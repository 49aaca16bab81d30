"""Distances between sources against a plain count of every term, and against SQL. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

from starloom.llm import jobs, source_divergence
from tests.oracle import assert_same


def plain(rows, least, top):
    """The same rows from a full table of terms by sources."""
    docs = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), la or "", s or "")
            for t, la, s in rows]
    out = set()
    for lang in {d[1] for d in docs}:
        own = [d for d in docs if d[1] == lang]
        found = Counter(w for words, *_ in own for w in set(words))
        kept = sorted(w for w, n in found.items() if n >= least)

        def shares(texts):
            uses = Counter(w for words in texts for w in words if w in set(kept))
            size = sum(uses.values()) + 5 * len(kept)
            return uses, {w: 1 + 10**9 * (uses[w] + 5) // size for w in kept}

        _, whole = shares([d[0] for d in own])
        by_source = {s: shares([d[0] for d in own if d[2] == s]) for s in {d[2] for d in own}}
        for source, (uses, p) in by_source.items():
            pairs = [(-sum(abs(p[w] - by_source[o][1][w]) for w in kept), o) for o in by_source if o != source]
            terms = [(whole[w] - p[w], w) for w in kept if uses[w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def table(spark, rows):
    """Documents with columns that clash with the operator's own."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows],
                                 "text string, lang string, source string, rank int, term string, shard int")


def test_sources_equal_a_full_table_of_terms(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Cat", "dog", "ÉTÉ", "été", "x1y", "don't", "名", "zz", "Zz", "a", "b c", "İ"]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40]))), rng.choice(["en", "de", None, ""]),
             rng.choice(["s1", "s2", "s2", "s2", "Ä", None])) for _ in range(300)]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("alone", "nl", None)] + [("cat " * 5000, "en", "s9")] * 3
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 7)
    monkeypatch.setattr(source_divergence, "RUNS_AT_ONCE", 3)
    monkeypatch.setattr(source_divergence, "STRETCH", 2)
    for least, top in product((1, 20), (2, 50)):
        found = source_divergence.source_divergence(table(spark, rows).repartition(5), least, top).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, least, top)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence.source_divergence(table(spark, [])).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    row = spark.range(1).selectExpr("9000000000000L uses", "9000000000001L size", "3L terms")
    got = row.select(source_divergence.share("uses", "size", "terms")).first()[0]
    assert got == 1 + 10**9 * (9 * 10**12 + 5) // (9 * 10**12 + 16)


def test_job_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(jobs.divergence_of_sources(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}",
                    source_divergence.SOURCE_DIVERGENCE_SQL)
