"""Licence notices in text, found with a generalised suffix automaton of licence templates.

The automaton holds every run of words of every template.  A text is streamed through it once, which
gives the longest template run ending at each word (its matching statistics).  Long matches of one
template are chained across small gaps into spans, and a span that covers most of a template names the
licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: Opening words of well-known licences and their notices.
TEMPLATES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files"],
    "apache-2": ["unless required by applicable law or agreed to in writing software distributed under the "
                 "license is distributed on an as is basis"],
    "cc-by-nc": ["creative commons attribution noncommercial"],
    "gpl": ["under the gnu general public license", "under the terms of the gnu general public license as "
            "published by the free software foundation"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
}
MIN_MATCH = 3
MAX_GAP = 4
MIN_COVERED = 0.75
#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
SCHEMA = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
          "labels array<string>, score double, spans array<string>")


def words_of(text: str) -> list[bytes]:
    """Words of letters, digits and anything beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().translate(SEPARATORS).split()


class Automaton:
    """Suffix automaton over the words of several templates; state 0 is the empty match."""

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs that reach ``state`` + ``word`` with one more word than ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, length, state) of the longest run ending at each word that ends one."""
        following, link, longest = self.next, self.link, self.length
        known, state, length = set(following[0]), 0, 0
        for at, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in following[state]:
                state = link[state]
                length = longest[state]
            state = following[state][word]
            length += 1
            yield at, length, state


class LicenceScanner:
    def __init__(self, phrases: dict[str, list[str]] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        named = [(label, words_of(t), True) for label, x in phrases.items() for t in x]
        named += [(label, words_of(t), False) for label, x in templates.items() for t in x]
        self.labels = [x[0] for x in named]
        self.sizes = [len(x[1]) for x in named]
        self.automaton = Automaton([x[1] for x in named])
        self.ended = self._ended_phrases([x[2] for x in named])

    def _ended_phrases(self, is_phrase: list[bool]) -> list[list[int]]:
        """Phrases that end where each state's run ends, those that are only the last words of the run included."""
        automaton = self.automaton
        ended: list[list[int]] = [[] for _ in automaton.next]
        for state in sorted(range(1, len(ended)), key=automaton.length.__getitem__):
            shorter = ended[automaton.link[state]]
            whole = {t for t, end in automaton.ends[state] if is_phrase[t] and end == self.sizes[t] <= automaton.length[state]}
            ended[state] = sorted(whole.union(shorter))
        return ended

    def scan(self, text: str | None) -> tuple:
        words = words_of(text) if isinstance(text, str) else []
        starts, phrase_labels = [], set()
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        before: tuple[int, int, int] | None = None
        for at, length, state in self.automaton.matches(words):
            for phrase in self.ended[state]:
                if self.sizes[phrase] <= length:
                    starts.append(at - self.sizes[phrase] + 1)
                    phrase_labels.add(self.labels[phrase])
            if before and (at != before[0] + 1 or length <= before[1]):
                self._keep(before, runs)
            before = at, length, state
        if before:
            self._keep(before, runs)
        spans = [(self.labels[t], *span) for t, found in runs.items() for span in self._chains(t, found)]
        covered = [s for s in spans if s[3] >= MIN_COVERED]
        labels = phrase_labels | {s[0] for s in covered}
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(phrase_labels),
                sorted(labels), 1.0 if starts else max((s[3] for s in spans), default=0.0),
                [f"{label}:{start}:{end}" for start, end, label in sorted({(s[1], s[2], s[0]) for s in covered})])

    def _keep(self, match: tuple[int, int, int], runs: dict) -> None:
        at, length, state = match
        if length >= MIN_MATCH:
            for template, end in self.automaton.ends[state]:
                runs[template].append((at - length + 1, end - length, length))

    def _chains(self, template: int, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
        """(first word, end, covered share) of matches that follow each other in text and template."""
        start = end = reached = covered = None
        for at, place, length in sorted(found):
            follows = end is not None and 0 <= at - end <= MAX_GAP and 0 <= place - reached <= MAX_GAP
            if not follows:
                if end is not None:
                    yield start, end, covered / self.sizes[template]
                start, covered = at, 0
            end, reached, covered = at + length, place + length, covered + length
        if end is not None:
            yield start, end, covered / self.sizes[template]


def licences(text: Column, phrases: dict[str, list[str]] = PHRASES,
             templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """Struct of word and phrase counts, the first and last phrase start (words from 0), the labels that
    phrases and all templates give, the best covered share of a template as score, and the covered spans
    as ``label:start:end``.  A null text counts as empty: no words, no labels, score 0.
    """

    @F.pandas_udf(SCHEMA)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(phrases, templates)
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for texts in batches:
            found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)
