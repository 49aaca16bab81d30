"""Language identification by compression: the language whose dictionary shortens a text most wins.

Each language has a zstandard raw-content dictionary made of its commonest words.  A text's distinct words are
encoded once with every dictionary; the smallest encoding names the language and the relative distance
to the second smallest is the margin.  A text in none of the languages is about as far from all of them, so
a narrow margin rejects it; a text without a letter is rejected too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_TEXTS = 400
LONGEST_WORD = 64
DICTIONARY_BYTES = 32 << 10
BLOCK_BYTES = 4000
#: (bytes of distinct words, least margin from that length on), set between the margins of texts in a learned
#: language and those of texts whose language was left out.  The shorter a text, the less its margin tells.
MIN_MARGINS = (1, 0.02), (50, 0.04), (100, 0.045), (400, 0.03), (1500, 0.018)
TIE_MARGIN = 0.0005
NO_LETTERS = re.compile(r"[\W\d_]+")
SCHEMA = "language string, margin double, rejected boolean"


class Dictionary(NamedTuple):
    language: str
    words: bytes


def distinct_words(text: str) -> str:
    """Lower-cased words in order of first use, without digits and signs."""
    return NO_LETTERS.sub(" ", " ".join(dict.fromkeys(text.lower().split()))).strip()


def learn_dictionaries(docs: DataFrame, text: str = "text", language: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES) -> list[Dictionary]:
    """One dictionary per language value, the most frequent language first.

    It holds the words that stand in most of ``sample_texts`` different texts of the language, the commonest last, as many as
    fit into ``size`` bytes.  The texts are read whole.  Hashes are dealt into that many buckets and each bucket
    gives its least one, so the choice is aggregated where the rows are.  The driver gets no more words than can fit.
    Rows with a null text or language teach nothing.
    """
    rows = docs.select(F.col(language).alias("language"), F.xxhash64(text).alias("pick"), F.col(text).alias("text")).dropna()
    picks = (rows.groupBy("language", F.pmod("pick", F.lit(sample_texts)).alias("bucket"))
             .agg(F.min("pick").alias("pick"), F.count("*").alias("n")).collect())
    counts: Counter = Counter()
    for row in picks:
        counts[row["language"]] += row["n"]
    chosen = docs.sparkSession.createDataFrame([(r["language"], r["pick"]) for r in picks], "language string, pick long")

    @F.pandas_udf("array<string>")
    def words_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({w for w in distinct_words(t).split() if len(w) <= LONGEST_WORD}))

    sample = rows.join(F.broadcast(chosen), ["language", "pick"]).groupBy("language", "pick").agg(F.min("text").alias("text"))
    common = Window.partitionBy("language").orderBy(F.desc("texts"), "word")
    found = (sample.select("language", F.explode(words_in("text")).alias("word")).groupBy("language", "word").agg(F.count("*").alias("texts"))
             .withColumn("place", F.row_number().over(common)).where(F.col("place") <= size // 2).orderBy("place").collect())
    words: dict[str, list[str]] = {x: [] for x in sorted(counts, key=lambda x: (-counts[x], x))}
    room = dict.fromkeys(words, size + 1)
    for row in found:
        room[row["language"]] -= len(row["word"].encode()) + 1
        if room[row["language"]] >= 0:
            words[row["language"]].append(row["word"])
    return [Dictionary(x, " ".join(reversed(w)).encode()) for x, w in words.items() if w]


class Identifier:
    """Names the language of single texts."""

    def __init__(self, dictionaries: list[Dictionary], min_margins: tuple[tuple[int, float], ...] = MIN_MARGINS):
        self.min_margins = min_margins
        self.encoders = []
        for language, words in dictionaries:
            settings = zstandard.ZstdCompressionParameters.from_level(
                6, dict_size=len(words), source_size=BLOCK_BYTES, min_match=3,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            content = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.encoders.append((language, zstandard.ZstdCompressor(dict_data=content, compression_params=settings)))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, margin, rejected); equal sizes go to the more frequent language."""
        words = distinct_words(text) if isinstance(text, str) else ""
        # Numerals such as a half or a circled one are left among the words, but are no letters.
        data = words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""
        if not data or not self.encoders:
            return UNKNOWN, 0.0, not data
        sizes = self._sizes(data, BLOCK_BYTES)
        if self._margin(sizes) < TIE_MARGIN:  # sizes are whole bytes: look again before calling it a tie
            sizes = [a + b for a, b in zip(sizes, self._sizes(data, BLOCK_BYTES // 12))]
        margin = self._margin(sizes)
        best = self.encoders[sizes.index(min(sizes))][0]
        least = next((m for size, m in reversed(self.min_margins) if len(data) >= size), 0.0)
        return best, margin, margin < least

    def _sizes(self, data: bytes, block: int) -> list[int]:
        parts = [data[i:i + block] for i in range(0, len(data), block)]
        return [sum(len(c.compress(p)) for p in parts) for _, c in self.encoders]

    @staticmethod
    def _margin(sizes: list[int]) -> float:
        """Relative distance of the smallest size to the next; 1 with a single language."""
        least = sorted(sizes)[:2]
        return 1 - least[0] / least[1] if len(least) > 1 else 1.0


def identify_language(text: Column, dictionaries: list[Dictionary],
                      min_margins: tuple[tuple[int, float], ...] = MIN_MARGINS) -> Column:
    """Struct of the language (``und`` for a null text, one without letters or without dictionaries), the
    margin (0 to 1) and whether the text is rejected.

    A text is rejected if it has no letter or if its margin is below the least one for its length in
    ``min_margins``.  With a single language every margin is 1, so only texts without letters go.
    """

    @F.pandas_udf(SCHEMA)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(dictionaries, min_margins)
        for texts in batches:
            yield pd.DataFrame([identifier.identify(t) for t in texts], columns=["language", "margin", "rejected"])

    return identified(text)
