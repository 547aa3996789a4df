"""Hard negatives against a brute-force search over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from kioskpulse.llm import hard_negatives
from kioskpulse.llm.hard_negatives import hilbert_keys, interval, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


def brute_force(rows, k=5):
    sound = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    def score(a, b):
        return sum(x * y for x, y in zip(a[2], b[2]))

    found = []
    for anchor in sound:
        if anchor[0] % 100:
            continue
        others = sorted(((-score(anchor, o), o[0], o[1]) for o in sound if o is not anchor))
        for positive, positive_id, _ in [o for o in others if o[2] == anchor[1]][:k]:
            fitting = [o for o in others if o[2] != anchor[1] and 80 * -positive <= 100 * -o[0] <= 100 * -positive]
            found += [(anchor[0], positive_id, rank, o[1], -positive, -o[0]) for rank, o in enumerate(fitting[:k], 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect())


def test_neighbours_on_the_curve_touch():
    grid = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    ordered = grid[np.argsort([k.tobytes() for k in hilbert_keys(grid, 3)], kind="stable")]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_intervals_hold_every_product():
    rng = np.random.default_rng(1)
    block, queries = rng.integers(-9, 9, (50, 4)), rng.integers(-9, 9, (20, 4))
    low, high = interval(queries, block.min(0, keepdims=True), block.max(0, keepdims=True))
    products = queries @ block.T
    assert (low[:, 0] <= products.min(1)).all() and (products.max(1) <= high[:, 0]).all()


@pytest.mark.parametrize("bits", [3, 10])
def test_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", bits)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], "x") for i in range(900)]
    rows += [(i, 1, rows[100][2], "x") for i in range(900, 1001)]  # one very common vector
    rows += [(2000, None, rows[0][2], "x"), (2100, 1, None, "x"), (2200, 1, [math.nan] * 6, "x"), (2300, 1, [None] * 6, "x"),
             (2400, 2, [0.5, -0.5], "x"), (2500, 2, [], "x"), (None, 1, rows[0][2], "x")]
    expected = brute_force(rows)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_no_vectors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(100, 1, [0.1], "x")]) == []
