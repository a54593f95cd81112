"""Hotel directory, link quality per country, city blocks and the learned tree's rules, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lodgelink.operators import candidates, matches
from lodgelink.operators.blocking import block_join

LISTING = ("listing_id long, partner string, hotel_name string, country string, city_name string, rank double, "
           "lat double, long double, exported_at timestamp")


def _listings(spark, *rows):
    return spark.createDataFrame([(*r[:-1], dt.datetime(2026, 1, r[-1])) for r in rows], LISTING)


def test_directory_takes_each_field_from_the_newest_listing_that_has_it(spark):
    listings = _listings(
        spark,
        (1, "p1", "Old", "Spain", None, 3.0, 1.0, 2.0, 1),
        (2, "p2", "New", "", None, None, 9.0, None, 5),
        (3, "p2", "Tie", "Italy", None, 4.0, 5.0, 6.0, 1),
        (9, "p1", None, None, None, None, None, None, 2),
    )
    clusters = spark.createDataFrame([(i, 1, 3) for i in (1, 2, 3)], "listing_id long, cluster_id long, cluster_size long")
    found = sorted(tuple(r) for r in matches.hotel_directory(listings, clusters).collect())
    assert found == [
        (1, [1, 2, 3], 1, 2, "New", "", None, 3.0, 1.0, 2.0),
        (9, [9], 1, 0, None, None, None, None, None, None),
    ]


def test_quality_by_country_accepts_links_to_duplicates(spark):
    # 1-11 and 2-12 are known; 3 doubles 1, 13 doubles 11.
    listings = _listings(spark, *(
        (i, "p1" if i < 10 else "p2", "H", c, "X", 1.0, 1.0, 1.0, 1)
        for i, c in ((1, "Spain"), (2, None), (3, "Spain"), (4, "Spain"), (11, "Spain"), (12, "Chile"), (13, "Spain"))
    ))
    links = spark.createDataFrame([(1, 11), (3, 11), (3, 13), (1, 13), (4, 11), (4, 13)], "id_a long, id_b long")
    doubles = spark.createDataFrame([("p1", 1, 3), ("p2", 11, 13)], "partner string, id_low long, id_high long")
    known = spark.createDataFrame([(1, 1, 11), (1, 1, 11), (2, 2, 12), (3, 1, 99), (4, None, 11)],
                                  "pair_id long, a_listing_id long, b_listing_id long")
    found = {r.country: tuple(r)[1:] for r in matches.link_quality_by_country(listings, links, doubles, known).collect()}
    # 3-13 touches no listing with a known match; 4-11 touches one and is wrong.
    assert found == {"Spain": (1, 1, 1.0, 4, 2, 0.75), None: (1, 0, 0.0, 0, 0, None), "Chile": (0, 0, None, 0, 0, None)}


def test_city_blocks(spark):
    listings = _listings(
        spark,
        (1, "p1", "H", "Spain", "Vigo", 1.0, 1.0, 1.0, 1), (2, "p1", "H", "Spain", "Lugo", 1.0, 1.0, 1.0, 1),
        (3, "p1", "H", "Spain", "Lugo", None, 1.0, 1.0, 1), (4, "p1", "H", None, "Lugo", 1.0, 1.0, 1.0, 1),
        (11, "p2", "H", "Spain", "Vigo", 1.0, 1.0, 1.0, 1), (12, "p2", "H", "Spain", None, 1.0, 1.0, 1.0, 1),
        (13, "p2", "H", None, "Lugo", 1.0, 1.0, 1.0, 1),
    )
    known = spark.createDataFrame([(1, 1, 11), (2, 2, 12), (3, 4, 13), (4, 1, 77)], "pair_id long, a_listing_id long, b_listing_id long")
    found = {r.country: tuple(r)[1:] for r in candidates.city_block_counts(listings, known).collect()}
    assert found == {"Spain": (4, 1, 1, 2, 1, 0.5), None: (0, 0, 0, 1, 0, 0.0)}


def test_unordered_pairs_come_out_once(spark):
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 7).cast("string")).alias("key"))
    a, b = (rows.select(F.col("id").alias(f"id_{s}"), F.col("key").alias(f"key_{s}")) for s in "ab")
    found = block_join(a, "key_a", "id_a", b, "key_b", "id_b", pairs_per_cell=500, unordered=True)
    keys = {r.id: r.key for r in rows.collect()}
    pairs = [tuple(sorted((r.id_a, r.id_b))) for r in found.collect()]
    assert sorted(pairs) == [(i, j) for i in range(300) for j in range(i + 1, 300) if keys[i] == keys[j]]
