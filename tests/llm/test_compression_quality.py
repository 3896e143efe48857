"""The compression classifier on held-out and odd texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import compression_quality


def texts(rng, n):
    """Good prose and three kinds of junk: shouting, menus and endless repetition."""
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(300)]

    def prose(k):
        return " ".join(rng.choices(words, k=k)).capitalize() + "."

    junk = [lambda k: prose(k).upper().replace(" ", "!! "), lambda k: prose(k).replace(" ", " | "), lambda k: (rng.choice(words) + " ") * k]
    return [(prose(rng.randint(30, 400)), 1) if rng.random() < 0.7 else (rng.choice(junk)(rng.randint(30, 400)), 0) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    table = spark.createDataFrame(texts(random.Random(1), 900), "text string, label int")
    return compression_quality.train(table.union(table.limit(50)))


def scores(spark, model, rows):
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "k int, text string, sizes string").repartition(3)
    return [r["score"] for r in table.withColumn("score", model.score(F.col("text"))).orderBy("k").collect()]


def test_new_texts_are_told_apart(spark, model):
    rng = random.Random(1)
    held_out = texts(rng, 1200)[900:]
    found, labels = np.array(scores(spark, model, [t for t, _ in held_out])), np.array([q for _, q in held_out])
    assert ((found >= 0.5) == labels).mean() > 0.95
    # the score is a probability: over all texts it adds up to the number of good ones
    assert found.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_all_of_a_text_counts(spark, model):
    good, bad = (next(t for t, q in texts(random.Random(1), 99) if q == label) for label in (1, 0))
    assert scores(spark, model, [good + "\n" + bad * 200])[0] < scores(spark, model, [good])[0]


def test_odd_texts_have_a_score(spark, model):
    found = scores(spark, model, [None, "", " ", "a", "\0" * 9, "𝄞" * 300_000, "same", "same"])
    assert all(0 <= s <= 1 for s in found) and found[0] == found[1] and found[6] == found[7]


def test_too_few_labels(spark):
    def train(*rows):
        return compression_quality.train(spark.createDataFrame(list(rows), "text string, label int"))

    assert scores(spark, train(), ["a"]) == [0.5]
    assert scores(spark, train(("a", 1), ("b", 1), ("c", None)), ["a"])[0] > 0.99
    for few in ([("a", 1), ("b", 1), ("c", 0), (None, 0)], [(f"{'good' if n % 2 else 'bad'} text {n}", n % 2) for n in range(20)]):
        assert all(0 <= s <= 1 for s in scores(spark, train(*few), ["good text", None]))
