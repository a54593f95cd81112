"""Compiled tree routing and the evaluation metrics."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodgelink.functions import tree as trees
from lodgelink.operators import evaluation

NODE_SCHEMA = ("id int, prediction double, impurity double, gain double, left_child int, right_child int, "
               "split struct<feature_index: int, left_categories_or_threshold: array<double>, num_categories: int>")

# A hand-written tree using both kinds of split (a test input, not a learned model):
# 0: geo <= 0.015 -> 1 else predict 0; 1: name <= 0.45 -> predict 1 else 2;
# 2: rank in {0} -> 3 else predict 0; 3: geo <= 0.008 -> predict 1 else predict 0.
NODES = [
    (0, 0.0, 0.0, 0.0, 1, 2, (1, [0.015], -1)),
    (1, 1.0, 0.0, 0.0, 3, 4, (0, [0.45], -1)),
    (2, 0.0, 0.0, 0.0, -1, -1, None),
    (3, 1.0, 0.0, 0.0, -1, -1, None),
    (4, 0.0, 0.0, 0.0, 5, 6, (2, [0.0], 6)),
    (5, 1.0, 0.0, 0.0, 7, 8, (1, [0.008], -1)),
    (6, 0.0, 0.0, 0.0, -1, -1, None),
    (7, 1.0, 0.0, 0.0, -1, -1, None),
    (8, 0.0, 0.0, 0.0, -1, -1, None),
]


def _by_hand(name, geo, rank):
    if geo > 0.015:
        return 0.0, [0, 2]
    if name <= 0.45:
        return 1.0, [0, 1, 3]
    if rank != 0.0:
        return 0.0, [0, 1, 4, 6]
    return (1.0, [0, 1, 4, 5, 7]) if geo <= 0.008 else (0.0, [0, 1, 4, 5, 8])


def test_compiled_tree_routes_like_the_rules(spark):
    tree = trees.load_tree(spark.createDataFrame(NODES, NODE_SCHEMA))
    rnd = random.Random(7)
    rows = [(rnd.random(), rnd.choice([0.0, 0.004, 0.01, 0.015, 0.02]), rnd.choice([0.0, 0.5, 1.0, 7.0]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "name_dist double, geo_dist double, rank_dist double")
    feats = [F.col("name_dist"), F.col("geo_dist"), F.col("rank_dist")]
    out = df.select("*", trees.predict(tree, feats).alias("p"), trees.leaf_path(tree, feats).alias("path"),
                    trees.leaf_id(tree, feats).alias("leaf")).collect()
    for r in out:
        pred, path = _by_hand(r.name_dist, r.geo_dist, r.rank_dist)
        assert (r.p, list(r.path), r.leaf) == (pred, path, path[-1])


def test_error_and_pr_points(spark):
    # Three true positives, one false positive, two false negatives, four true negatives.
    rows = [(1, 1.0)] * 3 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(0, 0.0)] * 4
    scored = spark.createDataFrame(rows, "label int, prediction double")
    err = evaluation.error_summary(scored).first()
    assert (err.test_pairs, err.errors, err.test_error) == (10, 3, 0.3)
    points = [(r.point, r.recall, r.precision) for r in evaluation.pr_curve(scored).orderBy("point").collect()]
    assert points == [(0, 0.0, 1.0), (1, 0.6, 0.75), (2, 1.0, 0.5)]
    cells = {(r.label, r.prediction): r.pairs for r in evaluation.confusion_counts(scored).collect()}
    assert cells == {(1, 1.0): 3, (0, 1.0): 1, (1, 0.0): 2, (0, 0.0): 4}


def test_confusion_keeps_empty_cells_and_split_is_stable(spark):
    scored = spark.createDataFrame([(0, 0.0)], "label int, prediction double")
    assert evaluation.confusion_counts(scored).count() == 4
    pairs = spark.range(2000).select(F.col("id").alias("a_pair_id"), (F.col("id") % 7).alias("b_pair_id"))
    one = {tuple(r) for r in evaluation.train_test_split(pairs).collect()}
    two = {tuple(r) for r in evaluation.train_test_split(pairs.repartition(13)).collect()}
    assert one == two
    share = sum(1 for r in one if r[2] == "train") / len(one)
    assert 0.65 < share < 0.75
