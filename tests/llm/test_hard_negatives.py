"""Hard negatives against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from ordermart.llm.hard_negatives import bit_planes, hard_negatives, inner_products, subset_sums

VECTORS = "vec_id bigint, embedding array<double>, label int, shard int, positives string"


def brute_force(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in vector], label) for i, vector, label, *_ in rows]
    found = []
    for anchor, query, own in whole:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(query, vector, strict=False)), i, label) for i, vector, label in whole if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == own][:positives]:
            fits = [(i, -s) for s, i, label in scores if label != own and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0.2, 1) for _ in range(11)], rng.randrange(3), 0, None) for i in range(700)]
    rows += [(700 + i, [0.5] * 11, i % 2, 0, None) for i in range(300)] + [(1000, [3.0, -2.0], 1, 0, None)]
    odd = [(1010, None, 1, 0, None), (1020, [1.0, None], 1, 0, None), (1030, [math.nan] * 11, 1, 0, None), (1040, [math.inf], 1, 0, None), (1050, [1.0] * 11, None, 0, None), (None, [1.0] * 11, 1, 0, None)]
    repeated = [rows[0], rows[10], (20, rows[20][1], rows[20][2] + 1, 0, None)]
    got = hard_negatives(spark.createDataFrame([*rows, *odd, *repeated], VECTORS), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_lookups_equal_products():
    rng = np.random.default_rng(2)
    for low, high in ((-300, 300), (0, 5), (-(2**40), 2**40)):
        rows, anchors = rng.integers(low, high, (50, 16)), rng.integers(-200, 200, (7, 16))
        planes = 1 + int(max(rows.max(), -rows.min())).bit_length()
        codes = bit_planes(rows, planes).reshape(len(rows), planes, 2)
        assert (inner_products(codes, subset_sums(anchors)) == anchors @ rows.T).all()


def test_no_usable_rows(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), "true").count() == 0
    one = spark.createDataFrame([(50, [1.0], 1, 0, None)], VECTORS)
    assert hard_negatives(one, "true").count() == 0
