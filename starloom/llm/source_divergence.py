"""How far the sources of a language differ in their words, and which words set a source apart.

Every task counts its texts into a block of postings held in memory.  A full block is spilled as runs sorted
by term, one for each hash shard of the terms.  The task of a shard merges its runs with a heap, sums equal
postings and keeps the terms found in enough texts.  The distance of two sources starts from the terms that
neither uses; every term that one or both use then adds its correction, so no table of all terms by all
sources is ever built.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path

LEAST_TEXTS = 30
TOP_TERMS = 50
BLOCK_POSTINGS = 400_000
RUNS_AT_ONCE = 2_000
STRETCH = 4_096
#: Added to every count, so that no term has a share of zero.
PRIOR = 5
SHARES = 1_000_000_000
#: Upper-case A-Z become lower case; all other bytes below 128 separate terms.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
RUN = "shard int, term array<string>, lang array<string>, source array<string>, texts array<long>, uses array<long>"
FREQUENCIES = "lang string, term string, source string, uses long, all_uses long"


class Block:
    """Postings of some texts: in how many texts of a language and source a term stands, and how often."""

    def __init__(self, shards: int):
        self.shards = shards
        self.groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        self.postings = 0

    def add(self, text: str | None, lang: str | None, source: str | None) -> None:
        texts, uses = self.groups.setdefault((lang or "", source or ""), (Counter(), Counter()))
        terms = (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()
        self.postings -= len(texts)
        texts.update(set(terms))
        uses.update(terms)
        self.postings += len(texts)

    def runs(self):
        """A record batch with one sorted run for each shard.

        An empty term stands for the group itself, which may have no terms.
        """
        import pyarrow as pa
        terms, texts, uses, sizes = [], [], [], []
        for in_texts, in_all in self.groups.values():
            terms += [b"", *in_all]
            texts += [0, *map(in_texts.__getitem__, in_all)]
            uses += [0, *in_all.values()]
            sizes.append(len(in_all) + 1)
        group = np.repeat(np.arange(len(sizes)), sizes)
        names = [pa.array([g[i] for g in self.groups], pa.string()) for i in (0, 1)]
        shard = np.fromiter(map(crc32, terms), np.uint32, len(terms)) % self.shards
        table = pa.table({"shard": shard.astype(np.int32), "term": pa.array(terms, pa.binary()).cast(pa.string()),
                          "lang": names[0].take(pa.array(group)), "source": names[1].take(pa.array(group)),
                          "texts": pa.array(texts, pa.int64()), "uses": pa.array(uses, pa.int64())})
        table = table.sort_by([(c, "ascending") for c in ("shard", "term", "lang", "source")]).combine_chunks()
        shards, starts = np.unique(table["shard"].to_numpy(), return_index=True)
        ends = pa.array([*starts, len(terms)], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in table.column_names[1:]]
        return pa.RecordBatch.from_arrays([pa.array(shards), *lists], table.column_names)


def in_term_order(runs: list) -> Iterator:
    """The postings of all runs as tables in order of their terms; all postings of a term are in one table.

    A heap holds the last term of the next stretch of each run.  The smallest one is as far as all runs can be
    taken together.
    """
    import pyarrow as pa
    terms = [run["term"].combine_chunks() for run in runs]
    at = [0] * len(runs)

    def stretch(i: int) -> tuple[str, int]:
        return terms[i][min(at[i] + STRETCH, len(terms[i])) - 1].as_py(), i

    heap = [stretch(i) for i in range(len(runs))]
    heapify(heap)
    while heap:
        last = heap[0][0]
        parts = []
        for i, run in enumerate(runs):
            end = bisect_right(terms[i], last, at[i], min(at[i] + STRETCH, len(terms[i])), key=lambda term: term.as_py())
            if end == at[i] + STRETCH:
                end = bisect_right(terms[i], last, end, key=lambda term: term.as_py())
            parts.append(run.slice(at[i], end - at[i]))
            at[i] = end
        yield pa.concat_tables(parts)
        while heap and heap[0][0] == last:
            i = heappop(heap)[1]
            if at[i] < len(terms[i]):
                heappush(heap, stretch(i))


def summed(postings, keys: list[str]):
    """Postings with equal keys summed, in order of the keys."""
    sums = postings.group_by(keys, use_threads=False).aggregate([("texts", "sum"), ("uses", "sum")])
    return sums.rename_columns([*keys, "texts", "uses"]).sort_by([(k, "ascending") for k in keys])


def term_frequencies(docs: DataFrame, least_texts: int = LEAST_TEXTS, text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """Uses by source, and in all, of each term that stands in at least ``least_texts`` texts of a language.

    Rows with an empty term name the sources that a language has, with or without terms.  Null texts, languages
    and sources count as empty.  The texts are read once.
    """
    import pyarrow as pa
    import pyarrow.compute as pc
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posting = ["term", "lang", "source"]

    def spill(batches: Iterator) -> Iterator:
        block = Block(shards)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                block.add(*row)
                if block.postings >= BLOCK_POSTINGS:
                    yield block.runs()
                    block = Block(shards)
        yield block.runs()

    def merge(batches: Iterator) -> Iterator:
        runs = []
        for batch in batches:
            for row in range(batch.num_rows):
                runs.append(pa.table([c[row].values for c in batch.columns[1:]], batch.schema.names[1:]))
                if len(runs) >= RUNS_AT_ONCE:
                    runs = [pa.concat_tables(summed(x, posting) for x in in_term_order(runs)).combine_chunks()]
        for postings in in_term_order(runs):
            totals = summed(postings, posting[:2])
            kept = totals.filter(pc.or_(pc.equal(totals["term"], ""), pc.greater_equal(totals["texts"], least_texts)))
            if kept.num_rows:
                kept = kept.select(["term", "lang", "uses"]).rename_columns(["term", "lang", "all_uses"])
                found = summed(postings, posting).join(kept, posting[:2], join_type="inner", use_threads=False)
                yield from found.select(["lang", "term", "source", "uses", "all_uses"]).to_batches()

    runs = docs.select(F.col(text), F.col(lang), F.col(source)).mapInArrow(spill, RUN)
    return runs.repartitionById(shards, F.col("shard")).mapInArrow(merge, FREQUENCIES)


def share(uses, size, terms) -> Column:
    """Share of a term in billionths, from 1, rounded down; exact for counts of any size."""
    whole = F.lit(SHARES).cast("decimal(10,0)") * (F.col(uses) + PRIOR).cast("decimal(19,0)")
    return 1 + F.call_function("div", whole, F.nullif(F.col(size) + PRIOR * F.col(terms), F.lit(0)).cast("decimal(19,0)"))


def _gap(a: str, b: str) -> Column:
    return F.abs(F.col(a) - F.col(b))


def source_divergence(docs: DataFrame, least_texts: int = LEAST_TEXTS, top_terms: int = TOP_TERMS, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows (lang, source, part, item, value, rank), ranked within each language, source and part.

    Part ``pair``: each other source of the language, with the summed distance of all term shares.  Part ``term``: up to
    ``top_terms`` terms whose share in the source lies furthest above that in the whole language.  Ties go by name.  A
    language without kept terms has distances of 0, and a table without rows gives none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "term-frequencies")
    term_frequencies(docs, least_texts, text, lang, source).write.parquet(path)
    stored = spark.read.schema(FREQUENCIES).parquet(path)
    posted = stored.where("term != ''")
    languages = posted.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("uses").alias("lang_size"))
    sizes = posted.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    groups = (stored.where("term = ''").select("lang", "source").distinct()
              .join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .na.fill(0, ["size", "terms", "lang_size"]).withColumn("none", F.lit(0))
              .withColumn("base", share("none", "size", "terms")).drop("none"))
    shares = (posted.join(groups, ["lang", "source"])
              .select("lang", "term", "source", "base", share("uses", "size", "terms").alias("p"),
                      share("all_uses", "lang_size", "terms").alias("q")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    unused = (groups.join(others, "lang").where("source != item")
              .select("lang", "source", "item", F.coalesce(F.col("terms") * _gap("base", "item_base"), F.lit(0)).alias("value")))
    one_sided = (shares.groupBy("lang", "source", "base", "p").agg(F.count("*").alias("n")).join(others, "lang")
                 .where("source != item").groupBy("lang", "source", "item")
                 .agg(F.sum(F.col("n") * (_gap("p", "item_base") - _gap("base", "item_base"))).alias("value")))
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "base", "p")).alias("users"))
    both = (users.select("lang", "users", F.explode("users").alias("a"))
            .select("lang", "a", F.explode(F.filter("users", lambda b: b["source"] > F.col("a.source"))).alias("b"))
            .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
            .agg(F.sum(_gap("a.p", "b.p") - _gap("a.p", "b.base") - _gap("a.base", "b.p") + _gap("a.base", "b.base")).alias("value")))
    corrections = one_sided.union(both)
    mirrored = corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = (unused.union(corrections).union(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("part", F.lit("pair")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"))
               .withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(telling)
    return ranked.select("lang", "source", "part", "item", F.col("value").cast("long"), F.col("rank").cast("int"))


#: The same rows for a table ``documents``, with 30 texts and 50 terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
kept AS (SELECT lang, term, count(*) AS uses FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30),
langs AS (SELECT lang, count(*) AS terms, sum(uses) AS size FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
used AS (SELECT w.lang, w.source, w.term, count(*) AS uses FROM words w JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, sum(uses) AS size FROM used GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(u.uses, 0) AS uses,
    1 + (1000000000::HUGEINT * (coalesce(u.uses, 0) + 5)) // (coalesce(s.size, 0) + 5 * l.terms) AS p,
    1 + (1000000000::HUGEINT * (k.uses + 5)) // (l.size + 5 * l.terms) AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN sizes s USING (lang, source)
    LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
