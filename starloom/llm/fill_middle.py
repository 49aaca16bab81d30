"""Fill-in-the-middle training texts: documents cut in three, with the middle moved to the end.

Cuts are counted in words.  A rolling hash divides every text into chunks at places that depend on the text
alone, so passages that many documents share fall into the same chunks.  Each distinct chunk is summarised once:
how many words end in it, where, and what its borders look like.  The summary is cached under the chunk's own
bytes, which a lookup compares in full.  Adding up the summaries of a document gives its number of words and the
chunk that holds a cut; only that chunk's word ends are then looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.util import as_col

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CACHED_CHUNKS = 100_000
BYTES_AT_ONCE = 4 << 20
WINDOW = 32
CUT_BITS = 9
LONGEST_CHUNK = 8192
GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, 256, dtype=np.uint32)
IS_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def chunk_ends(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Ends of the chunks of several texts that lie one after the other; every text ends a chunk."""
    rolled = GEAR[data]
    width = 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    found = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    # The first window of a text also covers the text before it.
    starts = np.concatenate([[0], text_ends])
    found = found[found - starts[np.searchsorted(starts, found, "right") - 1] >= WINDOW]
    ends = np.union1d(found, text_ends[text_ends > 0])
    sizes = np.diff(ends, prepend=0)
    more = (sizes - 1) // LONGEST_CHUNK
    begins = np.repeat(ends - sizes, more)
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.union1d(ends, begins + nth * LONGEST_CHUNK)


class Summary(NamedTuple):
    """Ends of words inside a chunk, as offsets, and whether white space stands at its borders."""
    word_ends: np.ndarray
    words: int
    white_first: bool
    white_last: bool


def summarise(chunk: bytes) -> Summary:
    white = IS_WHITE[np.frombuffer(chunk, np.uint8)]
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return Summary(ends, len(ends), bool(white[0]), bool(white[-1]))


class Cutter:
    """Counts the words of texts and finds the places behind given numbers of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}

    def _summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= CACHED_CHUNKS:
                self.known.clear()
            found = self.known[chunk] = summarise(chunk)
        return found

    def cuts(self, data: bytes, ends: list[int], draws: tuple[int, int]) -> tuple[int, int, int]:
        """Number of units, and the byte offsets behind the two drawn numbers of units, the smaller one first.

        ``ends`` are those of the chunks.  A unit is a word with the white space before it; white space at the end of
        the text is one more.
        """
        summaries = [self._summary(data[a:b]) for a, b in zip([0, *ends], ends)]
        # Words that end exactly between a chunk and the next one count for the next.
        between = [False] + [b.white_first and not a.white_last for a, b in zip(summaries, summaries[1:])]
        before = [0]
        for summary, border in zip(summaries, between):
            before.append(before[-1] + border + summary.words)
        units = before[-1] + bool(summaries)
        places = []
        for wanted in sorted(draw % (units + 1) for draw in draws):
            if wanted in (0, units):
                places.append(len(data) if wanted else 0)
                continue
            chunk = int(np.searchsorted(before, wanted)) - 1
            start = ends[chunk - 1] if chunk else 0
            inside = wanted - before[chunk] - between[chunk]
            places.append(start + (int(summaries[chunk].word_ends[inside - 1]) if inside else 0))
        return units, places[0], places[1]


def cut_texts(texts: list[str], draws: list[tuple[int, int]], cutter: Cutter) -> Iterator[tuple[int, str, str, str]]:
    """Number of units, prefix, middle and suffix of each text."""
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at + len(group) < len(texts) and (not group or size < BYTES_AT_ONCE):
            group.append(texts[at + len(group)].encode("utf-8", "surrogatepass"))
            size += len(group[-1])
        text_ends = np.cumsum([len(data) for data in group])
        ends = chunk_ends(np.frombuffer(b"".join(group), np.uint8), text_ends)
        last = np.searchsorted(ends, text_ends, "right")
        first = np.concatenate([[0], last[:-1]])
        for i, data in enumerate(group):
            own = (ends[first[i]:last[i]] - (text_ends[i] - len(data))).tolist()
            units, a, b = cutter.cuts(data, own, draws[at + i])
            yield units, *(part.decode("utf-8", "surrogatepass") for part in (data[:a], data[a:b], data[b:]))
        at += len(group)


def _draw(key: Column, seed: int, group: int) -> Column:
    """One of eight numbers below 2 ** 32 that depend on the key and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """Rows (key, n, form, prefix_chars, middle_chars, output) with the text that a model is trained on.

    About ``percent`` of the texts are cut behind two random numbers of their n units; a unit is a word with the white
    space before it, or white space at the end.  Form ``psm`` puts the parts as prefix, suffix, middle, and ``spm`` puts
    the suffix first.  All other texts stay as they are (``plain``): empty and null ones, which count as empty, and those
    that contain one of the marks.  The choice depends on the key and ``seed``, so rows that share a key are treated alike.
    """

    @F.pandas_udf("n long, prefix string, middle string, suffix string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        cutter = Cutter()
        for texts, first, second in batches:
            rows = list(cut_texts(list(texts), list(zip(first.tolist(), second.tolist())), cutter))
            yield pd.DataFrame(rows, columns=["n", "prefix", "middle", "suffix"])

    whole = F.coalesce(as_col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (_draw(F.col(key), seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(F.col(key), seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    parts = docs.select(F.col(key), form.alias("form"),
                        cut(whole, _draw(F.col(key), seed, 0), _draw(F.col(key), seed, 1)).alias("x"))
    prefix, middle, suffix = F.col("x.prefix"), F.col("x.middle"), F.col("x.suffix")
    output = (F.when(F.col("form") == "plain", F.concat(prefix, middle, suffix))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cut_up = F.col("form") != "plain"
    return parts.select(key, "x.n", "form", F.when(cut_up, F.length(prefix).cast("long")).alias("prefix_chars"),
                        F.when(cut_up, F.length(middle).cast("long")).alias("middle_chars"), output.alias("output"))


def restored(output, form) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    output, form = as_col(output), as_col(form)
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
