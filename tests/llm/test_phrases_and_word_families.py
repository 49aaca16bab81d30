"""Licence phrases inside longer templates, and insults that come in many forms."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.llm import licence_scan, toxicity


def test_phrases_inside_templates_and_other_phrases_are_found():
    rng = random.Random(4)
    for _ in range(200):
        phrases = {str(i): [" ".join(rng.choices("abc", k=rng.randint(1, 4)))] for i in range(4)}
        templates = {"long": [" ".join(rng.choices("abc", k=rng.randint(3, 12))) for _ in range(3)]}
        text = rng.choices("abcd", k=60)
        plain = sorted((at, label) for label, (phrase,) in phrases.items() for at in range(60)
                       if text[at:at + len(phrase.split())] == phrase.split())
        found = licence_scan.LicenceScanner(phrases, templates).scan(" ".join(text))
        assert found[1] == len(plain) and found[2:4] == (min(plain)[0], max(plain)[0]) if plain else found[1:4] == (0, None, None)
        assert found[4] == sorted({label for _, label in plain})


def test_many_forms_of_one_stem_say_more_than_a_single_one(spark):
    # All words are made up: clean texts hold at most one word that begins like the insult.
    rng = random.Random(5)

    def text(i):
        words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(30)]
        forms = 3 if i % 5 == 0 else i % 5 == 1
        return " ".join(words + ["zorgle" + end for end in rng.sample("bcdfghjklm", int(forms))])

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(900, None), (901, "you imbecile")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = dict(docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity(F.col("text"), model)).collect())
    assert {i for i, score in scores.items() if score >= 0.7} == {901, *range(600, 900, 5)}
