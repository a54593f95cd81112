"""Negatives, features and the training set on a hand-made labelled file."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lodgelink.operators import cleaning, pairs
from lodgelink.functions import distances

# Four made-up known matches; row 2's side B cleans to nothing, row 3 is alone in IT.
ROWS = [
    (0, "Hotel Alfa", "FR", "Paris", 3.0, 0.0, 0.0, "Alfa", "FR", "Paris", 3.0, 3.0, 4.0),
    (1, "Beta Lodge", "FR", "Lyon", 4.0, 6.0, 8.0, "Betta", "FR", "Lyon", 2.0, 15.0, 8.0),
    (2, "Hotel", "FR", "Nice", 1.0, 0.0, 8.0, "Spa", "FR", "Nice", 1.0, 0.0, 8.0),
    (3, "Delta", "IT", "Rome", 5.0, 1.0, 1.0, "Delta Club", "IT", "Rome", 4.5, 1.0, 1.0),
]
SCHEMA = ("pair_id bigint, a_hotel_name string, a_country string, a_city_name string, a_rank double, "
          "a_lat double, a_long double, b_hotel_name string, b_country string, b_city_name string, "
          "b_rank double, b_lat double, b_long double")

# (a, b, label, name_dist, geo_dist, geo_dist with the fixed latitude, rank_dist)
EXPECTED = {
    (0, 0): (1, 0.0, 5.0, 0.0),
    (1, 1): (1, 0.2, 9.0, 2.0),
    (2, 2): (1, 1.0, 0.0, 0.0),
    (3, 3): (1, 0.0, 0.0, 0.5),
    (0, 1): (0, 0.8, 10.0, 1.0),
    (1, 0): (0, 0.75, math.sqrt(52), 1.0),
    (2, 0): (0, 1.0, 4.0, 2.0),
    (2, 1): (0, 1.0, 6.0, 1.0),
}


def test_training_set_golden(spark):
    clean = cleaning.clean_labelled_pairs(spark.createDataFrame(ROWS, SCHEMA))
    got = {(r.a_pair_id, r.b_pair_id): (r.label, r.name_dist, r.geo_dist, r.rank_dist)
           for r in pairs.training_set(clean).collect()}
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        assert got[key][0] == want[0]
        for g, w in zip(got[key][1:], want[1:]):
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12), (key, got[key], want)


def test_fixed_latitude_keeps_the_same_pairs(spark):
    clean = cleaning.clean_labelled_pairs(spark.createDataFrame(ROWS, SCHEMA))
    plain = {(r.a_pair_id, r.b_pair_id, r.b_lat) for r in pairs.negative_pairs(clean).collect()}
    fixed = {(r.a_pair_id, r.b_pair_id, r.b_lat) for r in pairs.negative_pairs(clean, fix_latitude=True).collect()}
    assert {p[:2] for p in plain} == {p[:2] for p in fixed}
    assert (0, 1, 6.0) in plain and (0, 1, 15.0) in fixed


def test_distances_are_symmetric_and_bounded(spark):
    df = spark.createDataFrame([("ABC", "ABD"), ("", ""), ("A", ""), ("KITTEN", "SITTING")], "a string, b string")
    rows = df.select(distances.name_distance(F.col("a"), F.col("b")).alias("ab"),
                     distances.name_distance(F.col("b"), F.col("a")).alias("ba")).collect()
    for r in rows:
        assert r.ab == r.ba and 0.0 <= r.ab <= 1.0
    assert [r.ab for r in rows][1] == 1.0
