"""Mined hard negatives against a plain search over all pairs, on rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quoteforge.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows, step):
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows}
    labels = {i: label for i, _, label, _ in rows}
    found = set()
    for a in (i for i in vectors if i % step == 0):
        score = {i: sum(x * y for x, y in zip(vectors[a], v)) for i, v in vectors.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            hard = [i for i in ranked if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)}
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.4) for x in centres[i % 5]], draw.randrange(3), "x") for i in range(600)]
    rows += [(i, rows[3][1], i % 2, "x") for i in range(600, 700)]  # one common vector
    rows += [(700, [0.0] * 6, 1, "x"), (701, [1e6, 1e6, 0.0, 0.0, 0.0, 1.0], 1, "x"), (710, [3e5] * 6, 0, "x"), (711, [1e6] * 6, 0, "x"), (712, [0.5, 2.0], 1, "x")]
    return rows


@pytest.mark.parametrize("block_numbers", [4_000_000, 60])
def test_negatives_match_a_plain_search(spark, vectors, block_numbers):
    odd = [(None, [1.0] * 6, 1, "x"), (801, None, 1, "x"), (802, [1.0, None], 1, "x"), (803, [float("nan")] * 6, 1, "x"), (804, [float("inf")] * 6, 1, "x"), (810, [1.0] * 6, None, "x"), vectors[10], vectors[20]]
    given = spark.createDataFrame([*vectors, *odd], VECTORS).repartition(5)
    found = hard_negatives.mine(given, "vec_id % 10 = 0", block_numbers=block_numbers).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_search(vectors, 10)


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), "true").collect() == []


def test_products_stay_exact_beyond_floating_point():
    left, right = np.array([[2**40 + 1, 3], [5, 7]]), np.array([[2**20 + 1, 1], [2, 2**62], [1, 1]])
    assert hard_negatives.products(left, right).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3, 2**63 - 1, 2**40 + 4], [5 * 2**20 + 12, 2**63 - 1, 12]]


def test_walks_end_early_when_nothing_further_can_count(monkeypatch):
    ids, labels = np.arange(5000), np.zeros(5000, np.int64)
    angles = np.linspace(0, np.pi, 5000)
    vectors = np.round(1000 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(np.int64)
    anchors = hard_negatives.Anchors(ids[:3], labels[:3], vectors[:3])
    lists = hard_negatives.Lists.empty(np.full((3, 1), -(2**62)), np.full((3, 1), 2**62), 5)
    seen, exact = [], hard_negatives.products
    monkeypatch.setattr(hard_negatives, "products", lambda a, b: seen.append(len(b)) or exact(a, b))
    hard_negatives.walk(anchors, lists, ids, labels, vectors, True)
    scores = exact(vectors[:1], vectors[1:])[0]
    assert sum(seen) < 5000 / 4 and lists.scores[0, 0].tolist() == sorted(scores.tolist())[:-6:-1]
