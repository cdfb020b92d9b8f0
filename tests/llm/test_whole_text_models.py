"""Models learned from whole texts, rare languages and empty tables.  All texts are made up for the test."""

from __future__ import annotations

import logging
import math
from collections import Counter

import pytest

from campaignlens.llm import mixing, queries

TEXTS = {"en": "the house and the river of the town ", "de": "das haus und der fluss in der stadt "}
DOCS = "doc_id long, text string, lang string"


def plain_cross_entropy(training, text, discount=0.75, order=4):
    """Interpolated Kneser-Ney by its definition, over strings; any run of other characters is one space."""
    def grams(t):
        t = " " * (order - 1) + " ".join(t.split()) + " " * t.endswith(" ")
        return [t[i:i + order] for i in range(len(t) - order + 1)]

    counts = {order: Counter(g for t in training for g in grams(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])

    def chance(gram, symbols):
        n = len(gram)
        same = {g: c for g, c in counts[n].items() if g[:-1] == gram[:-1]}
        lower = chance(gram[1:], symbols) if n > 1 else 1 / symbols
        if not same:
            return lower
        total = sum(same.values())
        return max(same.get(gram, 0) - discount, 0) / total + discount * len(same) / total * lower

    letters = set("".join(t for group in TEXTS.values() for t in group)) - {" "}
    found = grams(text)
    return -sum(math.log(chance(g, len(letters) + 2)) for g in found) / len(found)


def test_targets_out_of_reach_are_reported(spark, caplog):
    measured = spark.createDataFrame([(100, [1.0, 0.0])], "n_words long, posterior array<double>")
    with caplog.at_level(logging.WARNING):
        assert mixing.fit_rates(measured, ["a", "b"], {"a": 1.0}) == [] and not caplog.records
        mixing.fit_rates(measured, ["a", "b"], {"a": 0.5, "b": 0.5}, max_steps=3)
    assert "not reached" in caplog.text
