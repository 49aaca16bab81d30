"""Packing tokenised documents into sequences of bounded length by exact complements.

Which lengths go together depends only on how many pieces there are of each length, at most one number
per possible length.  The plan takes the longest open length and looks up one, two or three other lengths
whose sum fills the gap exactly; with none available, the largest length that fits goes in and the
search goes on with the smaller gap.  A pattern is used as often as its lengths last, so the plan stays
small at any number of pieces.  Each piece then finds its place from its length and its rank among equals.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root, scratch_path

CAPACITY = 4096
END_OF_DOCUMENT = 1
CELL_PIECES = 100_000
CACHED_WORDS = 800_000
TEXTS_AT_ONCE = 1000
SIGNS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
#: Signs that stand together are encoded together, and so are the marks of special tokens.  The separators
#: from 1C to 1F are signs for a tokenizer, though Python takes them for white space.
#: A small iota below joins another letter once that is in lower case.
CLUMPS = r"[^\w\s][^\w\s]|[\'_|\x1c-\x1f\u0345]"
#: Capitals whose lower case depends on the letters and marks around them.
BOUND_CAPITALS = "\u03a3", "\u0130"
CACHED_CHARS = 40
PIECES = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=1)
def splitting_letters() -> re.Pattern:
    """Letters that normalisation always turns into a letter and a mark, which then joins the signs after it."""
    letters = (c for c in map(chr, range(0x300, sys.maxunicode + 1)) if c.isalpha())
    return re.compile("[" + "".join(c for c in letters if not unicodedata.normalize("NFC", c).isalpha()) + "]")


class WordIds:
    """Token ids of whole texts, with each word encoded once while it stays in the cache.

    The tokenizer must split at blanks and line breaks, lower-case its input, keep runs of letters apart
    from other signs and mark the last token of each run.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self.known: dict[str, bytes] = {}
        self.clumps = re.compile(f"{CLUMPS}|{splitting_letters().pattern}")

    @staticmethod
    def _is_plain(word: str) -> bool:
        """Letters only, also once the word is normalised and in lower case."""
        return word.lower().isalpha() and (word.isascii() or not splitting_letters().search(word))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters together, which is far cheaper than one by one."""
        ids = self._ids(" ".join(words))
        stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        if len(stops) == len(words):
            self.known |= {w: ids[i:j].tobytes() for w, i, j in zip(words, [0, *stops], stops)}
        else:
            self.known |= {w: self._ids(w).tobytes() for w in words}

    def _learn(self, words: set[str]) -> None:
        letters = {w for w in words if self._is_plain(w)}
        rest, parts = words - letters, {}
        for word in rest:
            body = word.rstrip(SIGNS)
            if self._is_plain(body):
                parts[word] = body, word[len(body):]
        self._learn_letters(sorted((letters | {body for body, _ in parts.values()}).difference(self.known)))
        for word in (rest - parts.keys() | {signs for _, signs in parts.values()}).difference(self.known):
            self.known[word] = self._ids(word).tobytes()
        for word, (body, signs) in parts.items():
            self.known[word] = self.known[body] + self.known[signs]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = []
        for text in texts:
            if not self.clumps.search(text) and not any(c in text for c in BOUND_CAPITALS):
                text = text.lower().replace(",", " ,").replace(".", " .")
            split.append(text.replace("\n", " ").split(" "))
        new = set().union(*split).difference(self.known)
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache per worker process, which later tasks go on using."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids and the end mark, cut into pieces of ``capacity`` ids; null counts as empty.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Columns: doc_id, piece (from 0), start, length and ids (little-endian, 32 bits each).
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        words = word_ids(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                keys, texts = (c.to_pylist() for c in batch.slice(first, TEXTS_AT_ONCE).columns)
                for doc, ids in zip(keys, words.encode([t or "" for t in texts])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(own) // 4, own))
                types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(cut, PIECES)


class Complements:
    """Looks up one, two or three available lengths with a given sum; remembers the last pair of each sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.pairs: dict[int, tuple[int, int] | None] = {}

    def holds(self, lengths: tuple[int, ...] | None) -> bool:
        return bool(lengths) and all(self.left[x] >= n for x, n in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, int] | None:
        known = self.pairs.get(total, ())
        if known is None or self.holds(known):
            return known
        larger = np.arange((total + 1) // 2, total)
        fits = (self.left[larger] > 0) & (self.left[total - larger] > (larger * 2 == total))
        found = np.flatnonzero(fits)
        self.pairs[total] = (int(larger[found[-1]]), int(total - larger[found[-1]])) if len(found) else None
        return self.pairs[total]

    def filling(self, gap: int) -> tuple[int, ...] | None:
        if self.left[gap]:
            return (gap,)
        if pair := self.pair(gap):
            return pair
        for first in np.flatnonzero(self.left[:gap - 1])[::-1].tolist():
            pair = self.pair(gap - first)
            if pair and self.holds((first, *pair)):
                return first, *pair
        return None


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, sequence of that rank, offset), sorted; later ranks take later sequences.

    ``counts[x]`` is the number of pieces of length x, its last index the capacity.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64)
    given, plan, sequence = np.zeros_like(left), [], 0
    complements = Complements(left)
    while len(lengths := np.flatnonzero(left)):
        pattern = [int(lengths[-1])]
        gap = capacity - pattern[0]
        left[pattern[0]] -= 1
        while gap > 0:
            more = complements.filling(gap)
            if more is None:
                fitting = np.flatnonzero(left[:gap])
                if not len(fitting):
                    break
                more = (int(fitting[-1]),)
            for x in more:
                left[x] -= 1
            pattern += more
            gap -= sum(more)
        times = 1 + min(int(left[x]) // n for x, n in Counter(pattern).items())
        offset = 0
        for x in pattern:
            plan.append((x, given[x], sequence, offset))
            given[x] += times
            left[x] -= times - 1
            offset += x
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Other columns stay; rows that are alike in all columns get places of their own.
    """
    checkpoint_root(pieces.sparkSession)
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20))
    dealt = pieces.withColumn("_cell", spread).checkpoint()
    total = dealt.count()
    cells = -(-total // CELL_PIECES) or 1
    dealt = dealt.withColumn("_cell", F.pmod("_cell", F.lit(cells)).cast("int"))
    in_cell = dealt.groupBy("length", "_cell").agg(F.count("*").alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in in_cell.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = packing_plan(counts)
    key = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64)
        own = np.searchsorted(key, at, "right") - 1
        return pd.DataFrame({"sequence_id": plan[own, 2] + at - key[own], "offset": plan[own, 3]})

    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("length", "_cell").orderBy(*pieces.columns)) - 1
    placed = (dealt.withColumn("_rank", rank).join(in_cell.withColumn("_before", before), ["length", "_cell"])
              .withColumn("_place", place("length", F.col("_before") + F.col("_rank"))))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_stored(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for rows with large columns, such as token ids.

    The rows are stored once in the scratch folder.  Only their numbers and lengths are packed, and each
    row is then joined to its place.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    (pieces.withColumn("_row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    places = pack(stored.select("_row", "length"), capacity).drop("length")
    return stored.join(places, "_row").drop("_row")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
