"""Hard negatives against plain Python, on odd rows, and the matrix product below them."""

from __future__ import annotations

import math
import random

import numpy as np
from lodgelink.llm import hard_negatives
from lodgelink.llm.hard_negatives import inner_products, mine_hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label string, tile int, anchor int, of string"


def test_inner_products_of_odd_shapes():
    random_rows = np.random.default_rng(1)
    for rows, others, width in ((1, 1, 1), (70, 33, 65), (129, 200, 67), (64, 64, 0)):
        left, right = (random_rows.integers(-(2**40), 2**40, (n, width)) for n in (rows, others))
        assert (inner_products(left, right) == left @ right.T).all()


def _brute(rows):
    usable = {}
    for key, vector, label, *_ in rows:
        if key is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        found = label, [math.floor(256 * x) for x in vector]
        usable[key] = min(found, usable.get(key, found))
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor in (k for k in usable if k % 5 == 0):
        label, vector = usable[anchor]
        scores = sorted((-product(vector, v), k, of) for k, (of, v) in usable.items() if k != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [(k, -s) for s, k, of in scores if of != label and 50 * -high <= 100 * -s <= 95 * -high]
            out += [(anchor, positive, rank, k, -high, s) for rank, (k, s) in enumerate(fitting[:3], 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    """Made up for the test: ties, a label with most rows, short vectors, repeated keys and rows that take no part."""
    rng = random.Random(2)
    rows = [(k, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)], rng.choice("aaaab"), 1, 2, "x") for k in range(150)]
    rows += [rows[3], rows[5], (7, [1.0] * 6, "b", 0, 0, "y"), (900, [0.5], "a", 0, 0, None), (905, [], "b", 0, 0, None)]
    rows += [(None, [1.0], "a", 0, 0, ""), (910, None, "a", 0, 0, ""), (915, [1.0], None, 0, 0, "")]
    rows += [(920, [None, 1.0], "a", 0, 0, ""), (925, [math.nan], "a", 0, 0, ""), (930, [math.inf], "a", 0, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 30)
    found = mine_hard_negatives(docs, F.col("vec_id") % 5 == 0)
    expected = _brute(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
