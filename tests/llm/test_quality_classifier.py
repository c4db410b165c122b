"""The quality classifier on texts made up for the test, judged on texts it has not seen labels of."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quoteforge.llm import quality_classifier

DOCS = "doc_id long, text string, quality string, score double"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(300)]
    good = lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."
    bad = [lambda n: " | ".join(draw.choice(words) for _ in range(n)), lambda n: " ".join(draw.choice(words).upper() + "!!" for _ in range(n)), lambda n: " ".join(f"{w} {w} {w}" for w in draw.choices(words, k=n))]
    return [(i, (draw.choice(bad) if i % 4 == 0 else good)(draw.randint(5, 80)), "x", 0.5) for i in range(600)]


def test_unseen_texts_are_told_apart(spark, rows):
    odd = [(900, None, "x", 0.5), (901, "", "x", 0.5), (902, "word " * 300_000, "x", 0.5), (None, rows[0][1], "x", 0.5), rows[0]]
    docs = spark.createDataFrame([*rows, *odd], DOCS).repartition(4)
    labels = spark.createDataFrame([*[(i, int(i % 4 != 0)) for i in range(400)], (None, 1), (401, None), (9999, 1)], "doc_id long, quality int")
    found = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    unseen = [r.predicted == (r.doc_id % 4 != 0) for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(unseen) >= 0.95 * len(unseen) == 190
    scores = {r.doc_id: r.score for r in found}
    assert np.allclose([scores[900], scores[None]], [scores[901], scores[0]])


def test_without_labels_or_texts(spark, rows):
    docs, labels = spark.createDataFrame(rows[:5], DOCS), spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    assert {r.score for r in quality_classifier.score(docs, model).collect()} == {0.5}
    assert quality_classifier.score(docs.filter("false"), quality_classifier.train(docs.filter("false"), labels)).collect() == []


def test_temperature_makes_scores_honest():
    draw = np.random.default_rng(1)
    features = draw.normal(size=(6000, quality_classifier.WIDTH))
    chance = 1 / (1 + np.exp(-2 * features[:, 0]))
    network = quality_classifier.Network.fit(features[:4000], draw.random(4000) < chance[:4000])
    scores, truth = network.scores(features[4000:]), draw.random(2000) < chance[4000:]
    for low in (0.0, 0.25, 0.5, 0.75):
        inside = (scores >= low) & (scores < low + 0.25)
        assert abs(scores[inside].mean() - truth[inside].mean()) < 0.12


def test_averages_do_not_depend_on_the_step():
    vectors = np.random.default_rng(0).normal(size=(quality_classifier.ROWS, quality_classifier.WIDTH))
    texts = pa.array(["a b c d e", None, "f", "g " * 50 + "h!"])
    assert np.allclose(quality_classifier.pooled(texts, vectors, 3), quality_classifier.pooled(texts, vectors))
