"""Byte-level BPE: texts to token ids and back, equal to tiktoken's with the split pattern below.

Texts are cut into words without a regular expression.  Each code point has a class, and a class is a function
from one state of a small automaton to the next.  Composing functions is associative, so the states of all
characters of a batch come from a blocked prefix scan over whole arrays.  The words go through pair merging
once each and stay in a cache; every token keeps its byte offset, which decoding writes it back to.

The split pattern:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CACHED_WORDS = 200_000
CACHED_CHARS = 40
CHARS_AT_ONCE = 1 << 20
#: Words from this length on keep their pairs in a heap.
LONG_WORD = 100
SCAN_WIDTH = 64

# Classes of characters.  The letters of 's 't 'm 'd, of 're 've and of 'll have their own.
OTHER, LETTER, NUMBER, BLANK, SPACE, QUOTE, ONE, FIRST_OF_TWO, E, L, END = range(11)
# What stands before a character: a run, a possible start of a short form such as 're, or a finished token.
IN_OTHER, IN_LETTERS, IN_NUMBERS, AFTER_BLANK, AFTER_SPACE, AFTER_QUOTE, AFTER_RV, AFTER_L, DONE = range(9)
# Where a token starts: at this character, at the one before, or both.
HERE, BEFORE = 1, 2
RUNS = {OTHER: IN_OTHER, NUMBER: IN_NUMBERS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, QUOTE: AFTER_QUOTE, END: DONE}
SHORT_FORMS = {(AFTER_QUOTE, ONE): DONE, (AFTER_QUOTE, FIRST_OF_TWO): AFTER_RV, (AFTER_QUOTE, L): AFTER_L,
               (AFTER_RV, E): DONE, (AFTER_L, L): DONE}


def step(state: int, kind: int) -> tuple[int, int]:
    """The next state and where tokens start."""
    if (state, kind) in SHORT_FORMS:
        return SHORT_FORMS[state, kind], 0
    run = RUNS.get(kind, IN_LETTERS)
    white = kind in (BLANK, SPACE)
    if state in (AFTER_BLANK, AFTER_SPACE):
        if white:
            return run, 0
        if kind == END:
            return run, HERE
        # The last white space of a run stands apart; a blank belongs to the word that follows.
        return (IN_OTHER, BEFORE) if (state, kind) == (AFTER_BLANK, QUOTE) else (run, BEFORE if state == AFTER_BLANK else BEFORE | HERE)
    if state in (AFTER_RV, AFTER_L):
        return run, BEFORE if run == IN_LETTERS else BEFORE | HERE
    if state in (IN_OTHER, AFTER_QUOTE) and kind in (OTHER, QUOTE):
        return IN_OTHER, 0
    return run, 0 if run == state and run in (IN_LETTERS, IN_NUMBERS) else HERE


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Every function that classes compose to, as rows of next states, and the table of their compositions.

    The first rows are the classes themselves.
    """
    known = [tuple(step(s, k)[0] for s in range(DONE + 1)) for k in range(END + 1)]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:
        for g in known[:END + 1]:
            after = tuple(g[s] for s in f)
            if after not in number:
                number[after] = len(known)
                known.append(after)
    table = [[number[tuple(g[s] for s in f)] for g in known] for f in known]
    return np.array(known, np.uint8), np.array(table, np.uint8 if len(known) <= 256 else np.uint16)


NEXT, COMPOSED = _functions()
STARTS = np.array([[step(s, k)[1] for k in range(END + 1)] for s in range(DONE + 1)], np.uint8)


def prefix_scan(functions: np.ndarray) -> np.ndarray:
    """The composition of each function with all before it."""
    if len(functions) <= SCAN_WIDTH:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = COMPOSED[out[i - 1], out[i]]
        return out
    blocks = -(-len(functions) // SCAN_WIDTH)
    padded = np.full(blocks * SCAN_WIDTH, functions[-1])
    padded[:len(functions)] = functions
    columns = np.ascontiguousarray(padded.reshape(blocks, SCAN_WIDTH).T)
    for i in range(1, SCAN_WIDTH):
        columns[i] = COMPOSED[columns[i - 1], columns[i]]
    before = prefix_scan(columns[-1])[:-1]
    columns[:, 1:] = COMPOSED[before, columns[:, 1:]]
    return columns.T.reshape(-1)[:len(functions)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, by the Unicode tables of the tokenizer library itself."""
    import tiktoken
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        singles = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        for first in range(0, 0x110000, 0x800):
            if first != 0xD800:  # surrogates, which no text holds
                found = bytes(singles.encode_ordinary("".join(map(chr, range(first, first + 0x800))))).decode()
                classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    for letters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", ONE), ("rv", FIRST_OF_TWO), ("e", E), ("l", L)):
        classes[[ord(c) for c in letters]] = kind
    return classes


def word_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where words start in ``text``; the characters at ``ends`` separate texts and are words of their own."""
    kinds = character_classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    kinds[ends] = END
    states = np.empty(len(kinds), np.uint8)
    states[:1] = DONE
    states[1:] = NEXT[prefix_scan(kinds.astype(COMPOSED.dtype))[:-1], DONE]
    marks = STARTS[states, kinds]
    starts = marks & HERE > 0
    starts[:-1] |= marks[1:] & BEFORE > 0
    return np.flatnonzero(starts)


class BytePairs:
    """Encodes and decodes with one table of token ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.known: dict[str, bytes] = {}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def merged(self, word: bytes) -> list[int]:
        """Token ids of one word: the neighbours with the lowest rank merge first, the leftmost among equals."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(word) >= LONG_WORD:
            return self._merged_long(word)
        rank, none = self.ranks.get, len(self.ranks) + 1
        parts = [word[i:i + 1] for i in range(len(word))]
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def _merged_long(self, word: bytes) -> list[int]:
        size = len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size))

        def pair(i: int) -> int | None:
            return self.ranks.get(word[i:after[after[i]]]) if after[i] < size else None

        current = [pair(i) for i in range(size)]
        heap = [(r, i) for i, r in enumerate(current) if r is not None]
        heapify(heap)
        while heap:
            r, i = heappop(heap)
            if current[i] != r:
                continue
            gone = after[i]
            after[i] = after[gone]
            before[after[i]] = i
            current[gone] = None
            for j in (i, before[i]):
                if j >= 0:
                    current[j] = pair(j)
                    if current[j] is not None:
                        heappush(heap, (current[j], j))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[word[i:after[i]]])
            i = after[i]
        return ids

    def _learn(self, words: set[str]) -> None:
        for word in words:
            self.known[word] = np.array(self.merged(word.encode("utf-8", "replace")), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        joined = "\n".join(texts) + "\n"
        starts = word_starts(joined, ends)
        places = starts.tolist()
        words = [joined[a:b] for a, b in zip(places, [*places[1:], len(joined)])]
        stops = np.searchsorted(starts, ends).tolist()
        for stop in stops:
            words[stop] = ""
        new = set(words).difference(self.known)
        new.discard("")
        self.known[""] = b""
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, words[a:b])) for a, b in zip([0, *stops], stops)]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]
        return ids

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token in its text."""
        return np.cumsum(self.sizes[ids]) - self.sizes[ids]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of the tokens, each written from its own offset on, counted from the first one's."""
        if not len(ids):
            return b""
        sizes, offsets = self.sizes[ids], offsets.astype(np.int64)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = np.zeros(int(offsets[-1] - offsets[0] + sizes[-1]), np.uint8)
        out[np.repeat(offsets - offsets[0], sizes) + within] = self.letters[np.repeat(self.places[ids], sizes) + within]
        return out.tobytes()


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """One table and cache per worker process, which later tasks go on using."""
    return BytePairs(path)


def groups_of_texts(texts: Iterable) -> Iterator[list[str]]:
    """Consecutive texts of an Arrow column, about ``CHARS_AT_ONCE`` characters together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if group and size + len(text) > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def tokenise(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Rows (key, tokens): a struct of ``ids`` and ``offsets``, the token ids and where each one starts in the UTF-8 text.

    Both are little-endian, with 32 bits a token.  ``ranks`` is the path of a rank file that every executor
    can read.  A null or empty text has no tokens; special tokens are ordinary text.  Repeated keys keep their rows.
    With ``decoded`` a third column has the bytes that the tokens give back.
    """
    import pyarrow as pa

    def encode(batches: Iterator) -> Iterator:
        pairs = byte_pairs(ranks)
        for batch in batches:
            at = 0
            for texts in groups_of_texts(batch.columns[1]):
                ids = pairs.encode(texts)
                offsets = [pairs.offsets(np.frombuffer(i, "<u4")).astype("<u4") for i in ids]
                tokens = pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([o.tobytes() for o in offsets], pa.binary())],
                                                    ["ids", "offsets"])
                columns = [batch.columns[0].slice(at, len(texts)), tokens]
                if decoded:
                    columns.append(pa.array([pairs.decode(np.frombuffer(i, "<u4"), o) for i, o in zip(ids, offsets)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(texts)

    names = [key, "tokens", "decoded"][:2 + decoded]
    types = StructType([docs.schema[key], *StructType.fromDDL("tokens struct<ids: binary, offsets: binary>, decoded binary").fields[:1 + decoded]])
    return docs.select(F.col(key), F.col(text)).mapInArrow(encode, types)


def decode(tokens: Column, ranks: str) -> Column:
    """UTF-8 bytes of ``tokens`` made by ``tokenise``, or of any stretch of them; null for null."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        pairs = byte_pairs(ranks)
        for batch in batches:
            yield pd.Series([None if i is None else pairs.decode(np.frombuffer(i, "<u4"), np.frombuffer(o, "<u4"))
                             for i, o in zip(batch["ids"], batch["offsets"])], dtype=object)

    return decoded(tokens)


def default_ranks(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
