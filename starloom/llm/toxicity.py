"""Toxicity scores from weak supervision.

Many voters look at a text: each fires on one word stem or phrase, or on several different words of one stem,
since an insult in its many forms says more than a single word that happens to begin like it.  Stems are found by
their association with known labels; a short list of general insults votes as well.  A generative label model estimates how
often each voter fires on toxic and on clean texts and how voters correlate beyond that, so that voters
seeing the same thing do not count twice.  Its posterior labels train a linear classifier over the votes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXTS = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_STEMS = 250
EVIDENCE = 4.0
ROUNDS = 15
LABEL_TRUST = 3.0
#: Log odds of a text with a single general insult, where no label says more, and of one without any vote.
AT_ITS_WORD, NO_VOTE = 1.0, -3.0
SEVERAL = "+"
PUNCTUATION = "\"'([{.,;:!?)]}+"
#: General insults, by their first six letters at most, and phrases.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "pathet", "worthl", "disgus", "imbeci", "dumbas")
PHRASES = ("shut up", "hate you", "kill yourself", "go to hell")


class Model(NamedTuple):
    voters: tuple[str, ...]
    weights: np.ndarray
    bias: float


def stems(text: str | None) -> set[str]:
    """First letters of every lower-cased word, at each stem length that the word has, and the known phrases.

    A stem that several different words begin with comes a second time, behind ``SEVERAL``.
    """
    lowered = (text or "").lower()
    words = {w.strip(PUNCTUATION) for w in lowered.split()}
    counts = Counter([w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n])
    return counts.keys() | {SEVERAL + stem for stem, n in counts.items() if n > 1} | {p for p in PHRASES if p in lowered}


def votes(text: str | None, slots: dict[str, int]) -> list[int]:
    """Voters that fire on the text."""
    return sorted(slots[s] for s in stems(text) & slots.keys())


def _stem_rows(batches: Iterator) -> Iterator:
    """(toxic, trace, stems) per text; near copies mostly share the trace, their least word triple."""
    import pyarrow as pa
    for batch in batches:
        traces, found = [], []
        for text in batch["text"].to_pylist():
            words = (text or "").lower().split()
            triples = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
            traces.append(min(map(xxhash.xxh3_64_intdigest, triples)) >> 1)
            found.append(sorted(stems(text)))
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], pa.array(traces, pa.int64()), pa.array(found, pa.list_(pa.string()))],
            ["toxic", "trace", "stems"])


def telling_stems(rows: DataFrame, most: int = MAX_STEMS) -> list[str]:
    """Stems more frequent in toxic texts than chance over all stems would explain, strongest first."""
    totals = rows.agg(F.sum("toxic"), F.count("*")).first()
    toxic, total = totals[0] or 0, totals[1]
    if not 0 < toxic < total:
        return []
    counts = rows.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.sum("toxic").cast("double").alias("hits"), F.count("*").cast("double").alias("n"))
    share, base = F.col("hits") / F.col("n"), toxic / total
    missed = F.col("n") - F.col("hits")
    gain = F.col("hits") * F.log(share / base) + F.when(
        missed > 0, missed * F.log((1 - share) / (1 - base))).otherwise(0.0)
    chance = float(np.log(max(counts.count(), 1)) + EVIDENCE)
    chosen = counts.where("hits > 0").where(share > 0.5).withColumn("gain", gain).where(F.col("gain") > chance)
    ranked = chosen.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(10 * most).collect()
    return apart([r["stem"] for r in ranked])[:most]


def apart(stems: Iterable[str]) -> list[str]:
    """The stems in order, without those that begin like an earlier one or that an earlier one begins with."""
    kept: list[str] = []
    for stem in stems:
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept


def label_posterior(fired: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic under the label model; ``labels`` count as one more voter."""
    posterior = np.where(labels == 1, 0.9, 0.05)
    for _ in range(ROUNDS):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        on_toxic = (posterior @ fired + 0.5) / (toxic + 1)
        on_clean = ((1 - posterior) @ fired + 0.05) / (clean + 1)
        rest = fired - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        joint = rest.T @ rest
        scale = np.sqrt(np.maximum(np.diag(joint), 1e-9))
        alike = np.maximum(joint / np.outer(scale, scale), 0)
        alone = 1 / np.maximum(alike.sum(0), 1)
        odds = np.log(toxic / clean) + LABEL_TRUST * (2 * labels - 1)
        odds = odds + fired @ (alone * np.log(on_toxic / on_clean))
        odds = odds + (1 - fired) @ (alone * np.log((1 - on_toxic) / (1 - on_clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_fit(fired: np.ndarray, target: np.ndarray, expected: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels; few texts leave a weight near the expected one."""
    x = np.hstack([fired, np.ones((len(fired), 1))])
    keep, weights = np.diag([ridge] * fired.shape[1] + [1e-6]), np.zeros(x.shape[1])
    centre = np.append(expected, 0.0)
    for _ in range(ROUNDS):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (guess * (1 - guess) + 1e-6)[:, None]).T @ x + keep
        weights = weights + np.clip(np.linalg.solve(curve, x.T @ (target - guess) - keep @ (weights - centre)), -2, 2)
    return weights


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from at most ``sample_texts`` labelled documents, picked by hash; near copies count once.

    ``labels`` has the key and a 0/1 label; rows with a null in either are left out.  Without labels of
    both kinds only the general voters vote.  A general voter that no labelled text has is taken at its word.
    """
    sample = (labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("toxic")).dropna()
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
    rows = (docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
            .select("toxic", "text").mapInArrow(_stem_rows, "toxic int, trace long, stems array<string>")
            .groupBy("trace").agg(F.max_by("toxic", F.struct("toxic", "stems")).alias("toxic"),
                                  F.max_by("stems", F.struct("toxic", "stems")).alias("stems")).checkpoint())
    voters = tuple(apart([*telling_stems(rows), *INSULTS, *PHRASES]))
    slots = F.array(*map(F.lit, voters))
    seen = rows.select("toxic", F.array_intersect("stems", slots).alias("stems")).orderBy("trace").collect()
    place = {v: i for i, v in enumerate(voters)}
    fired = np.zeros((len(seen), len(voters)))
    for row, found in enumerate(seen):
        fired[row, [place[s] for s in found["stems"]]] = 1
    given = np.array([r["toxic"] for r in seen], float)
    general = np.array([v.startswith(INSULTS + PHRASES) for v in voters])
    if not 0 < given.sum() < len(given):
        return Model(voters, np.where(general, AT_ITS_WORD - NO_VOTE, 0.0), NO_VOTE)
    fitted = linear_fit(fired, label_posterior(fired, given), np.where(general, AT_ITS_WORD - NO_VOTE, 0.0))
    bias = float(fitted[-1])
    return Model(voters, np.where(fired.any(0), fitted[:-1], AT_ITS_WORD - bias), bias)


def toxicity(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get that of no vote at all."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = {v: i for i, v in enumerate(model.voters)}
        for texts in batches:
            odds = np.array([model.weights[votes(t, slots)].sum() + model.bias for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return scored(text)
