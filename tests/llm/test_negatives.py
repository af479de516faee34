"""Hard negatives against a plain search over all inner products."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm import negatives
from tickframe.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, group long, block int"


def plain_negatives(rows, positives=5, most=3):
    known = {}
    for vec_id, label, vector in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    found = []
    for anchor, (label, values) in known.items():
        if anchor % 4:
            continue
        score = {i: sum(a * b for a, b in zip(values, v, strict=False)) for i, (_, v) in known.items()}
        ranked = sorted(known, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][0] == label and i != anchor][:positives]:
            hard = [i for i in ranked if known[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(anchor, p, r, n, score[p], score[n]) for r, n in enumerate(hard[:most], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(*r, "own", 7, None) for r in rows], SCHEMA)


def search(spark, rows):
    return sorted(map(tuple, hard_negatives(table(spark, rows), F.col("vec_id") % 4 == 0).collect()))


def odd_rows():
    rng = random.Random(5)
    vector = lambda n=12, size=1.0: [rng.gauss(0.1, size) for _ in range(n)]
    rows = [(i, rng.randrange(3), vector()) for i in range(150)]
    rows += [(i, i % 3, [0.5] * 12) for i in range(150, 190)]  # ties
    rows += [(200, None, vector()), (204, 1, None), (208, 1, [None, 1.0]), (212, 1, [float("nan")]), (216, 1, [float("inf")])]
    rows += [(None, 1, vector()), (220, 1, []), (224, 2, vector(3)), (228, 0, [0.0] * 12), rows[0], (8, 2, vector())]
    return rows


def test_equals_plain_search(spark):
    expected = plain_negatives(odd_rows())
    assert len(expected) > 100
    assert search(spark, odd_rows()) == expected


def test_blocks_and_large_values(spark, monkeypatch):
    """Several blocks of anchors, and components that need 64-bit sums."""
    rng = random.Random(6)
    rows = [(i, i % 2, [rng.uniform(-3e5, 3e5) for _ in range(5)]) for i in range(90)]
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    assert search(spark, rows) == plain_negatives(rows) != []


def test_nothing_to_search(spark):
    assert search(spark, []) == []
    assert search(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []  # no anchor
    assert search(spark, [(4, 1, [1.0]), (5, 2, [1.0])]) == []  # no positive
