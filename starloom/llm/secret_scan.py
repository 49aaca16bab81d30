"""Secrets in text, found through a trigram index over every rule's mandatory trigrams.

Each rule's regular expression is turned into a Boolean trigram query: an AND of clauses, each an
OR of trigram sets of which one must be present.  The texts of a batch are indexed once (one bitmap
of rows per trigram), a rule's postings are intersected, and only the remaining candidates meet the
expression itself.  A rule without mandatory trigrams, such as a run of hex digits, scans every text.
The index lives and dies with its batch, so the scan needs no shuffle and grows linearly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as node
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STRINGS = 64
SLICE_BYTES = 4 << 20


class Rule(NamedTuple):
    """``group`` of a match of ``pattern`` must be at least ``least`` characters long."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


ASSIGNED, ACCESS_KEY = "assign", "access"
HEX_RUN = Rule("hex", r"[0-9a-f]{16,}")
GENERAL_RULES = (
    Rule(ASSIGNED, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12, any_case=True),
    Rule(ACCESS_KEY, r"AKIA[A-Z0-9]+", least=18),
    HEX_RUN,
)
#: A key reaches to its END line.  Without one it is what follows the BEGIN line in header fields and base64, the last
#: line of which may be short.  Line breaks may be written as \n or be lost.
KEY_BODY = (r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:\s*\n[A-Za-z]+-[A-Za-z]+: [^\n]*)*(?:(?:\s|\\[nr])*[A-Za-z0-9+/]{20,}={0,2})*"
            r"(?:(?:[^\S\n]*\n[^\S\n]*|(?:\\[nr])+)[A-Za-z0-9+/]+={0,2}(?=[^\S\n]*(?:\n|\Z)|\\[nr]))?)")
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = GENERAL_RULES + SERVICE_RULES

Clause = frozenset[frozenset[str]]


def _strings(items) -> set[str] | None:
    """Every lower-cased string that the parsed ``items`` match, or None if there are too many."""
    found = {""}
    for op, arg in items:
        if op is node.LITERAL and arg < 128:
            more = {chr(arg).lower()}
        elif op is node.IN and all(o is node.LITERAL and a < 128 for o, a in arg):
            more = {chr(a).lower() for _, a in arg}
        elif op is node.SUBPATTERN:
            more = _strings(arg[3])
        elif op is node.BRANCH:
            options = [_strings(x) for x in arg[1]]
            more = None if None in options else set().union(*options)
        elif op is node.MAX_REPEAT and arg[:2] == (0, 1):
            more = _strings(arg[2])
            more = more and more | {""}
        elif op in (node.AT, node.ASSERT, node.ASSERT_NOT):
            more = {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that the lower-cased text of any match fulfils; none if no trigram is mandatory."""
    clauses: list[Clause] = []

    def close(strings: set[str]) -> None:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in options:
            clauses.append(frozenset(o for o in options if not any(p < o for p in options)))

    current = {""}
    for item in _parser.parse(pattern):
        more = _strings([item])
        if more is None or len(current) * len(more) > MAX_STRINGS:
            close(current)
            current = more or {""}
        else:
            current = {a + b for a in current for b in more}
    close(current)
    return clauses


class Scanner:
    """Finds the spans of all rules in a batch of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, r.compiled(), trigram_query(r.pattern)) for r in rules]
        grams = sorted({g for _, _, q in self.rules for clause in q for option in clause for g in option})
        self.slot_of = {g: i + 1 for i, g in enumerate(grams)}
        self.slots = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
        for gram, slot in self.slot_of.items():
            a, b, c = gram.encode()
            self.slots[a << 16 | b << 8 | c] = slot

    def postings(self, texts: list[str]) -> np.ndarray:
        """Row bitmaps by trigram slot."""
        parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        starts = np.cumsum([0] + [len(p) + 2 for p in parts[:-1]])
        data = np.frombuffer(b"\0\0".join(parts) + b"\0\0", np.uint8)
        rows = np.zeros((len(self.slot_of) + 1, len(texts)), bool)
        for at in range(0, len(data) - 2, SLICE_BYTES):
            own = data[at:at + SLICE_BYTES + 2].astype(np.uint32)
            slot = self.slots[own[:-2] << 16 | own[1:-1] << 8 | own[2:]]
            hits = np.flatnonzero(slot)
            rows[slot[hits], np.searchsorted(starts, hits + at, "right") - 1] = True
        return rows

    def candidates(self, query: list[Clause], postings: np.ndarray) -> np.ndarray:
        kept = np.ones(postings.shape[1], bool)
        for clause in query:
            kept &= np.any([np.all([postings[self.slot_of[g]] for g in option], 0) for option in clause], 0)
        return np.flatnonzero(kept)

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
        """(start, end, kind) per text in code points, by start and then by the order of the rules."""
        texts = [t if isinstance(t, str) else "" for t in texts]
        found: list[list] = [[] for _ in texts]
        if not texts:
            return found
        postings = self.postings(texts)
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in self.candidates(query, postings):
                found[row] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[row])
                               if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(s, e, self.rules[o][0].kind) for s, o, e in sorted(x)] for x in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of ``kind:start:end``, empty for a null or clean text."""

    @F.pandas_udf("array<string>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pd.Series([[f"{k}:{s}:{e}" for s, e, k in x] for x in scanner.spans(list(texts))], dtype=object)

    return spans(text)


def without_secrets(text: Column, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets share one mark, null stays null."""

    def masked(value: str | None, spans: list) -> str | None:
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join(parts) + value[at:] if spans else value

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for texts in batches:
            values = list(texts)
            yield pd.Series([masked(t, x) for t, x in zip(values, scanner.spans(values))], dtype=object)

    return clean(text)
