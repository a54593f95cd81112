"""Names of thousands of characters: their distances, and linking listings that have them. All names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodgelink.functions import distances
from lodgelink.functions import tree as trees
from lodgelink.operators import candidates

# Accepts pairs at most 1 degree and half of the name apart whose ratings are equal.
TREE = trees.Tree({
    0: trees.Node(0, 0.0, 1, 2, 1, (1.0,), -1),
    1: trees.Node(1, 0.0, 3, 4, 0, (0.5,), -1),
    2: trees.Node(2, 0.0, -1, -1, None, (), None),
    3: trees.Node(3, 0.0, 5, 6, 2, (0.0,), 6),
    4: trees.Node(4, 0.0, -1, -1, None, (), None),
    5: trees.Node(5, 1.0, -1, -1, None, (), None),
    6: trees.Node(6, 0.0, -1, -1, None, (), None),
})


def _changed(name: str, rng: random.Random, edits: int) -> str:
    letters = list(name)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randrange(2)] = rng.choice(["", "A", "É", "BC"])
    return "".join(letters)


def _names() -> list[tuple[str, str]]:
    rng = random.Random(5)
    names = ["".join(rng.choices("ABC É", k=n)) for n in (1, 7, 64, 65, 300, 900)]
    return [(a, b) for a in names for b in (a, _changed(a, rng, 1), _changed(a, rng, len(a) // 3), *names, "")]


def test_count_edits_is_the_edit_distance(spark):
    pairs = spark.createDataFrame(_names(), "a string, b string")
    for a, b, edits in pairs.select("a", "b", F.levenshtein("a", "b")).collect():
        assert distances.count_edits(a, b) == distances.count_edits(b, a) == edits


def test_long_names_are_linked_by_the_same_rules(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("ABCDEFGH ", k=1000))
    names = [long, _changed(long, rng, 200), _changed(long, rng, 900), long[:450], long[:120], "ALFA", "ALFA SUN", ""]
    rows = [(i, "X", name, float(i % 2), 0.0, 0.0) for i, name in enumerate(names * 2)]
    fields = ["listing_id", "country", "name", "rank", "lat", "long"]
    a, b = (candidates.prefixed(spark.createDataFrame(rows, fields), s).withColumnRenamed(f"{s}_listing_id", f"id_{s}") for s in "ab")
    every = candidates.with_features(a.crossJoin(b))
    expected = every.where(trees.predict(TREE, candidates.feature_vector()) == 1.0).select("id_a", "id_b", *distances.FEATURES).collect()
    found = candidates.accepted_pairs(a, b, TREE)
    assert sorted(found.select("id_a", "id_b", *distances.FEATURES).collect()) == sorted(expected)
    assert {(0, 0), (0, 8), (5, 13)} <= {(r.id_a, r.id_b) for r in expected}


def test_names_are_compared_only_where_they_decide(spark):
    rows = spark.createDataFrame([(0.5, 0.0, 0.0), (0.5, 0.0, 1.0), (2.0, 0.0, 0.0), (0.5, 0.6, 0.0)], "geo double, least double, rank double")
    worth = trees.may_predict(TREE, [F.lit(None), F.col("geo"), F.col("rank")], 0, F.col("least"))
    assert [r[0] for r in rows.select(worth).collect()] == [True, False, False, False]


def test_names_of_a_pair_are_compared_once(spark):
    """Splits that share a feature read one value of it, and so does the result."""
    rows = spark.createDataFrame([(1, "X", "ALFA", 0.0, 0.0, 0.0)], "listing_id long, country string, name string, rank double, lat double, long double")
    a, b = (candidates.prefixed(rows, s).withColumnRenamed(f"{s}_listing_id", f"id_{s}") for s in "ab")
    twice = trees.Tree(TREE.nodes | {5: trees.Node(5, 1.0, 7, 8, 0, (0.2,), -1), 7: trees.Node(7, 1.0, -1, -1, None, (), None), 8: trees.Node(8, 0.0, -1, -1, None, (), None)})
    found = candidates.accepted_pairs(a, b, twice).select("id_a", "id_b", "name_dist")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("levenshtein(") == 1
    assert [tuple(r) for r in found.collect()] == [(1, 1, 0.0)]
