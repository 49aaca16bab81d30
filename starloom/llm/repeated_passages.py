"""Passages that several documents share, found by content-defined chunking.

A gear rolling hash over the last 16 bytes cuts each text where its high bits are zero, so a boundary
depends only on the bytes before it and an insertion moves no later cut.  Chunks are compared by digest;
neighbouring chunks that other documents hold too are chained into one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_CHUNK = 16
MAX_CHUNK = 128
CUT_BITS = 4
MIN_PASSAGE_WORDS = 25
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 16, 256, dtype=np.uint16)


def cuts(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint16(width)
    ends, last = [], 0
    for end in (np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1).tolist():
        while end - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if end - last >= MIN_CHUNK:
            ends.append(end)
            last = end
    while last < len(data):
        last = min(last + MAX_CHUNK, len(data))
        ends.append(last)
    return ends


def chunk_table(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, start, size, words, digest) of every chunk; offsets count UTF-8 bytes, words its white space."""

    def chunks(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            keys, starts, sizes, words, digests = [], [], [], [], []
            for doc, value in zip(*(c.to_pylist() for c in batch.columns)):
                data = (value or "").encode("utf-8", "replace")
                ends = cuts(data) if data else []
                begins = [0, *ends[:-1]] if ends else []
                keys += [doc] * len(ends)
                starts += begins
                sizes += [e - b for b, e in zip(begins, ends)]
                words += [len(data[b:e].split()) - 1 for b, e in zip(begins, ends)]
                digests += [xxhash.xxh3_64_intdigest(data[b:e]) for b, e in zip(begins, ends)]
                if len(keys) >= 100_000:
                    yield _batch(pa, keys, starts, sizes, words, digests)
                    keys, starts, sizes, words, digests = [], [], [], [], []
            yield _batch(pa, keys, starts, sizes, words, digests)

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        chunks, "doc_id long, start int, size int, words int, digest long")


def _batch(pa, keys: list, starts: list, sizes: list, words: list, digests: list):
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(words, pa.int32()),
         pa.array(np.array(digests, np.uint64).view(np.int64))], ["doc_id", "start", "size", "words", "digest"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Every passage of at least ``min_words`` words that stands in more than one document.

    Columns: doc_id, start and size (UTF-8 bytes), words, n_chunks, first_doc (smallest document holding
    any of its chunks), removable_parts (start, size and words of each stretch that stands in smaller
    documents as well, so that it can go from this one) and removable (one of these stretches has at
    least ``min_words`` words).  Documents without such a passage, and null or empty texts, have no row.  A document
    that comes twice under one key counts once.  The partial chunks at both ends are not
    part of the reported span, so it covers the shared text except for up to ``MAX_CHUNK`` bytes there.
    """
    chunks = chunk_table(docs, key, text)
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .where("first_doc < last_doc").drop("last_doc"))
    in_text = Window.partitionBy("doc_id").orderBy("start")
    removable = F.col("first_doc") < F.col("doc_id")
    begins = ~F.coalesce(F.lag(F.col("start") + F.col("size")).over(in_text) == F.col("start"), F.lit(False))
    turns = F.col("begins") | (F.lag("removable").over(in_text) != F.col("removable"))
    runs = (chunks.join(shared, "digest").groupBy("doc_id", "start", "size", "words").agg(F.min("first_doc").alias("first_doc"))
            .withColumn("removable", removable)
            .withColumn("begins", begins).withColumn("turns", turns)
            .withColumn("run", F.sum(F.col("begins").cast("int")).over(in_text))
            .withColumn("part", F.sum(F.col("turns").cast("int")).over(in_text)))
    parts = runs.groupBy("doc_id", "run", "part", "removable").agg(
        F.min("start").alias("start"), F.sum("size").alias("size"), F.sum("words").alias("words"),
        F.count("*").alias("n_chunks"), F.min("first_doc").alias("first_doc"))
    part = F.when(F.col("removable"), F.struct("start", "size", "words"))
    return (parts.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.sum("size").alias("size"), F.sum("words").alias("words"),
                 F.sum("n_chunks").alias("n_chunks"), F.min("first_doc").alias("first_doc"),
                 F.some(F.col("removable") & (F.col("words") >= min_words)).alias("removable"),
                 F.sort_array(F.collect_list(part)).alias("removable_parts"))
            .where(F.col("words") >= min_words).drop("run"))
