"""Mixing sources to target weights with pivotal dependent rounding.

A source's target divided by its size is how often each of its documents should be taken, usually a
fraction.  Rounding each document alone would miss the target; here two documents exchange mass, weighted
by their size, until one of them is settled, so that the words taken in total never change.  Cells of
documents are settled side by side, and what each leaves open is settled in a tree of ever fewer cells.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
CELL_DOCUMENTS = 20_000
FAN_IN = 512
SEED = 5


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Rows (source, source_size, documents, target): ``share`` of all words dealt out by weight.

    ``weights`` repeat over the sources in code point order, null last.  No target exceeds
    ``max_repeats`` times its source's size; what that cuts off is dealt to the others by weight.  If
    every source is full, the rest is not dealt.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(ordered) - 1) % len(weights) + 1)))
    # Filling every source to the level cap / weight in turn: the true level is the highest one that
    # some number of full sources leaves to the others.
    fuller = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(cap).over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return (sources.withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "documents",
                    F.least(cap, F.col("level") * F.col("weight")).alias("target")))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Exchange copies between the rows of one cell until at most one is fractional."""
    return _settled(rows, False)


def settle_last(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle all rows of one cell; the last open one is rounded by chance."""
    return _settled(rows, True)


def _settled(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    copies, sizes = rows["copies"].to_numpy(float, copy=True), rows["size"].to_numpy(float)
    whole = np.floor(copies)
    part = copies - whole
    seed = zlib.crc32(f"{SEED} {rows['source'].iloc[0]} {rows['cell'].iloc[0]} {len(rows)}".encode())
    chance = np.random.Generator(np.random.PCG64(seed)).random(len(rows) + 1).tolist()
    held = -1
    for i in np.flatnonzero(part > 0).tolist():
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        up, down = min(a * (1 - part[held]), b * part[i]), min(a * part[held], b * (1 - part[i]))
        rises = chance[i] * (up + down) < down
        if a * (1 - part[held]) <= b * part[i] if rises else a * part[held] <= b * (1 - part[i]):
            part[held] = float(rises)
            part[i] -= (up if rises else -down) / b
            held = i
        else:
            part[i] = float(not rises)
            part[held] += (up if rises else -down) / a
        if min(part[held], 1 - part[held]) < 1e-9:
            part[held] = round(part[held])
            held = -1
    if last and held >= 0:
        part[held] = float(chance[-1] < part[held])
    rows["copies"] = whole + part
    return rows


def copies_to_take(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                   weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row: (doc_id, size, source, source_size, target, copies).

    The words taken from a source differ from its target by less than one document.  A row without
    words is not taken.  Equal input gives equal output, whatever its order or partitions.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).alias("source"),
                        size.alias("size")).checkpoint()
    sources = source_targets(sized, weights, share, max_repeats).withColumnRenamed("source", "name")
    cells = F.ceil(F.col("documents") / CELL_DOCUMENTS)
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("cell", F.pmod(F.xxhash64("doc_id"), cells).cast("long"))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .select("doc_id", "source", "size", "source_size", "target", "cell", "copies"))
    most = sources.agg(F.max(cells)).first()[0] or 1
    is_open = F.col("copies") != F.floor("copies")
    settled: DataFrame | None = None
    while True:
        last = most <= 1
        rows = rows.groupBy("source", "cell").applyInPandas(settle_last if last else settle, rows.schema)
        if last:
            done = rows if settled is None else settled.unionByName(rows)
            return done.select("doc_id", "size", "source", "source_size", "target", F.col("copies").cast("int").alias("copies"))
        rows = rows.checkpoint()
        done = rows.where(~is_open)
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.where(is_open).withColumn("cell", F.floor(F.col("cell") / FAN_IN))
        most = -(-most // FAN_IN)
