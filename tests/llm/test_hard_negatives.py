"""Hard negatives against a comparison of every anchor with every row, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def brute_force(rows, positives, negatives, percent):
    valid = {i: (y, [math.floor(256 * float(np.float32(x))) for x in v]) for i, y, v in rows}
    expected = set()
    for anchor in (i for i in valid if i % 10 == 0):
        label, vector = valid[anchor]
        others = [(-sum(a * b for a, b in zip(vector, v, strict=True)), i, y) for i, (y, v) in valid.items() if len(v) == len(vector)]
        others.sort()
        same = [(-s, i) for s, i, y in others if y == label and i != anchor][:positives]
        for score, positive in same:
            hard = [(-s, i) for s, i, y in others if y != label and percent[0] * score <= -100 * s <= percent[1] * score]
            expected |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(hard[:negatives], 1)}
    return expected


@pytest.mark.parametrize(("dimensions", "blocks"), [(2, (4096, 256)), (3, (150, 7)), (16, (300, 20))])
def test_hard_negatives_equal_brute_force(spark, scratch, monkeypatch, dimensions, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(dimensions)
    vectors = np.concatenate((rng.normal(size=(600, dimensions)), np.tile(rng.normal(size=dimensions), (60, 1)), np.zeros((30, dimensions))))
    rows = [(i, int(rng.integers(4)), v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, 1, [0.5] * (dimensions + 1), 0), (1001, 1, [0.5] * (dimensions + 1), 0), (1002, 2, [0.4] * (dimensions + 1), 0), (1010, 9, [], 0)]
    # The rows with other ids are invalid or repeat a row that stays.
    odd = [(2000, None, rows[0][2], 0), (2010, 1, None, 0), (2020, 1, [None] * dimensions, 0), (2030, 1, [math.nan] * dimensions, 0)]
    odd += [(2040, 1, [math.inf] * dimensions, 0), (None, 1, rows[0][2], 0), rows[5], rows[20]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scratch, positives=4, negatives=2)
    assert {tuple(r) for r in found.collect()} == brute_force([r[:3] for r in rows], 4, 2, (50, 95))


def test_the_lists_are_left_unread_beyond_the_bound():
    rng = np.random.default_rng(5)
    rows, anchors = rng.integers(-200, 200, (4000, 2)), np.array([[90, -70], [1, 150]])
    scores = hard_negatives.read_lists(anchors, rows, np.argsort(rows, axis=0).T, lambda found: np.sort(found)[:, -5])
    assert (scores > np.iinfo(np.int64).min).mean() < 0.2
    assert (np.sort(scores)[:, -5:] == np.sort(anchors @ rows.T)[:, -5:]).all()


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0, scratch).count() == 0
