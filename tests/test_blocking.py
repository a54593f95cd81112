"""The skew-spreading block join returns exactly the equi-join, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodgelink.operators.blocking import block_join


def _rows(n, keys, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "HOT" if rnd.random() < 0.6 else rnd.choice(keys)
        out.append((i, k))
    return out


def test_hot_key_matches_brute_force(spark):
    keys = ["A", "B", "", None, "c "]
    a = _rows(300, keys, 1)
    b = _rows(250, keys, 2)
    da = spark.createDataFrame(a, "id_a long, ka string")
    db = spark.createDataFrame(b, "id_b long, kb string")
    got = block_join(da, "ka", "id_a", db, "kb", "id_b", pairs_per_cell=500).select("id_a", "id_b").collect()
    want = {(i, j) for i, x in a for j, y in b if x is not None and x == y}
    assert len(got) == len(want)
    assert {(r.id_a, r.id_b) for r in got} == want


def test_condition_and_plan(spark):
    rows = [(i, "K") for i in range(40)]
    da = spark.createDataFrame(rows, "id_a long, ka string")
    db = spark.createDataFrame(rows, "id_b long, kb string")
    joined = block_join(da, "ka", "id_a", db, "kb", "id_b", condition=F.col("id_a") < F.col("id_b"), pairs_per_cell=50)
    assert joined.count() == 40 * 39 // 2
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
