"""Toxicity scores on made-up corpora with invented insults."""

import random

import numpy as np
import pytest

from sheetfold.llm.toxicity import INSULTS, fit_linear, fit_toxicity, score_toxicity, true_label_chances
from tests.llm.conftest import by_key

SCHEMA = "doc_id long, toxic int"


def make(draw, toxic):
    """A text of invented words; toxic ones have a form of an invented insult."""
    words = ["".join(draw.choice("bdfgklmn") + draw.choice("aeiou") for _ in range(3)) for _ in range(40)]
    return " ".join([*words, "zorgu" + draw.choice(["", "ta", "mi", "lo", "ke", "ru"])] if toxic else words)


def test_insults_in_new_forms_are_recognised(spark, texts):
    draw = random.Random(8)
    rows = [(i, make(draw, i % 5 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(None, 1), (7, None)], SCHEMA)
    model = fit_toxicity(texts([*rows, (None, "x"), (3, None)]), labels)
    new = [(1000 + i, make(draw, i % 2 == 0)) for i in range(200)]
    long = " ".join(make(draw, False) for _ in range(500))
    odd = [(1, "You ZORGUPI!"), (2, None), (3, ""), (4, "12 !"), (5, long), (6, long + " zorguta."), (None, "zorgu")]
    found = by_key(score_toxicity(texts(new + odd), model))
    assert [found[i]["score"] >= 0.5 for i, _ in new] == [i % 2 == 0 for i, _ in new]
    assert [found[i]["score"] >= 0.5 for i in (1, 2, 3, 4, 5, 6, None)] == [True, False, False, False, False, True, True]


def test_lists_decide_without_reviews(spark, texts):
    draw = random.Random(9)
    insults = INSULTS["english, mind"].split()
    rows = [(i, make(draw, False) + (" " + insults[i % 3] if i % 4 == 0 else "")) for i in range(400)]
    model = fit_toxicity(texts(rows), spark.createDataFrame([], SCHEMA))
    found = by_key(score_toxicity(texts([(1, "what an idiot"), (2, "what a day")]), model))
    assert found[1]["score"] > 0.5 > found[2]["score"]
    assert by_key(score_toxicity(texts([(1, "day")]), fit_toxicity(texts([]), spark.createDataFrame([], SCHEMA))))[1]["score"] < 0.5


def test_true_labels_follow_accurate_voters_not_many_copies_of_a_poor_one():
    draw = np.random.default_rng(3)
    truth = draw.random(4000) < 0.3
    good = [np.where(draw.random(4000) < 0.95, truth, ~truth) for _ in range(3)]
    poor = np.where(draw.random(4000) < 0.55, truth, ~truth)
    review = np.where(draw.random(4000) < 0.1, 1 + truth, 0)
    cast = np.column_stack([review, *[2 * g for g in good], *[2 * poor] * 6]).astype(np.int8)
    assert ((true_label_chances(cast) > 0.5) == truth).mean() > 0.98


def test_linear_weights_are_the_best_ones():
    draw = np.random.default_rng(4)
    text, key = np.nonzero(draw.random((300, 6)) < 0.4)
    chance = 1 / (1 + np.exp(1 - 3.0 * np.bincount(text[key == 2], minlength=300)))
    model = fit_linear(text, key.astype(np.uint64), chance, penalty=2.0)

    def loss(start, weights):
        score = start + np.bincount(text, np.asarray(weights)[key], 300)
        return (np.log1p(np.exp(score)) - chance * score).sum() + 2 * np.abs(weights).sum()

    best = np.zeros(6)
    best[model.keys.astype(int)] = model.weights
    least = loss(model.start, best)
    for i in range(6):
        for step in (-0.05, 0.05):
            assert least <= loss(model.start, best + step * (np.arange(6) == i)) + 1e-6
    assert least <= min(loss(model.start - 0.05, best), loss(model.start + 0.05, best))
    assert model.weights[model.keys == 2] == pytest.approx([2.6], abs=0.6)
