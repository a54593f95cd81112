"""Matches found by place alone, and when matches held, against every pair and every moment."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lodgelink.functions import tree as trees
from lodgelink.operators import candidates, history, matches, versions
from lodgelink.operators.blocking import block_join
from lodgelink.plans import linking, queries
from lodgelink.sources import tables


def _all_matches(listings, tree):
    """Every pair of both partners that the tree accepts, with no blocking."""
    a, b = candidates.partner_sides(candidates.prepared_listings(listings))
    pairs = candidates.with_features(a.crossJoin(b))
    return pairs.where(trees.predict(tree, candidates.feature_vector()) == 1.0)


def _tree(*rows):
    """Nodes as ``(prediction, left, right, feature, threshold)``."""
    split = lambda f, t: None if f is None else {"feature_index": f, "left_categories_or_threshold": [t], "num_categories": -1}
    return trees.tree_from_rows([
        {"id": i, "prediction": p, "left_child": a, "right_child": b, "split": split(f, t)} for i, (p, a, b, f, t) in enumerate(rows)
    ])


def test_reach_is_the_bound_of_accepting_leaves():
    leaf = lambda p: (p, -1, -1, None, None)
    bounded = _tree((0.0, 1, 2, 1, 0.5), (0.0, 3, 4, 0, 0.3), leaf(0.0), leaf(1.0), (0.0, 5, 6, 1, 0.1), leaf(1.0), leaf(0.0))
    assert trees.reach(bounded, 1) == 0.5 and trees.reach(bounded, 0) == math.inf
    assert trees.reach(_tree(leaf(0.0)), 1) == -math.inf
    assert trees.reach(_tree((0.0, 1, 2, 1, 0.5), leaf(0.0), leaf(1.0)), 1) == math.inf


def test_trees_without_a_bound_on_the_distance(spark, tiny):
    """Names alone decide: a country's pairs are all formed, and a search over all countries is refused."""
    by_name = _tree((0.0, 1, 2, 0, 0.2), (1.0, -1, -1, None, None), (0.0, -1, -1, None, None))
    listings = queries.current_listings(spark, tiny)
    everything = _all_matches(listings, by_name).where(F.col("a_country") == F.col("b_country"))
    assert {tuple(r) for r in candidates.link_with_tree(listings, by_name).collect()} == {
        tuple(r) for r in everything.select("id_a", "id_b").collect()
    }
    with pytest.raises(ValueError, match="any geographic distance"):
        candidates.matches_across_countries(listings, by_name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_linking_at_every_moment(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    delivered, tree = tables.hotel_listings(spark, folder), trees.load_tree(tables.tree_nodes(spark, folder))
    rows = [tuple(r) for r in queries.match_history(spark, folder).collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    moments = [dt.datetime(2026, m, 15) for m in (2, 4, 7, 9, 11)] + [dt.datetime(2030, 1, 1)]
    moments += [r[2] for r in rows[:1]] + [r[3] for r in rows if r[3]][:2]
    for moment in moments:
        holding = {r[:2] for r in rows if r[2] <= moment and (r[3] is None or r[3] > moment)}
        assert holding == {tuple(r) for r in candidates.link_with_tree(versions.listings_as_of(delivered, moment), tree).collect()}


def test_a_match_that_is_lost_and_found_again(spark, tiny):
    """Made up for the test: versions that change nothing, a late one, a deletion and a return."""
    day = lambda n: dt.datetime(2026, 1, n)
    version = lambda key, n, name, deleted=False, late=0: (
        key, "p1" if key == 1 else "p2", name, "Spain", "Madrid", 4.0, 40.0, -3.0, day(n), day(n + late), deleted
    )
    rows = [
        version(1, 1, "Sol"), version(2, 2, "Sol"), version(2, 2, "Sol"), version(1, 4, "Sol"), version(2, 5, "Zzzzzzzz", late=10),
        version(2, 6, "Sol"), version(1, 8, "Sol", True), version(1, 9, "Sol"), version(2, 12, "Quite another name"),
    ]
    names = ["listing_id", *versions.LISTING_FIELDS, "exported_at", "ingested_at", "deleted"]
    schema = tables.hotel_listings(spark, tiny).select(*names).schema
    tree = trees.load_tree(tables.tree_nodes(spark, tiny))
    found = sorted(map(tuple, history.match_history(spark.createDataFrame(rows, schema), tree).collect()))
    assert found == [(1, 2, day(2), day(8)), (1, 2, day(9), day(12))]


@pytest.fixture()
def spread_out(spark, monkeypatch):
    """Made-up listings of one country, 40 hotels a degree apart that p1 lists twice and p2 once, and the pairs that blocks form of them."""
    formed = []

    def counted(a, a_key, a_id, b, b_key, b_id, **more):
        formed.append(a.select(a_key).join(b.select(b_key), F.col(a_key) == F.col(b_key)).count())
        return block_join(a, a_key, a_id, b, b_key, b_id, **more)

    monkeypatch.setattr(candidates, "block_join", counted)
    rows = [(3 * i + k, "p2" if k == 2 else "p1", "Alfa", "Spain", "Vigo", 3.0, float(i), 0.5) for i in range(40) for k in range(3)]
    return spark.createDataFrame(rows, "listing_id long, partner string, hotel_name string, country string, city_name string, "
                                       "rank double, lat double, long double"), formed


NEAR = ((0.0, 1, 2, 1, 0.01), (1.0, -1, -1, None, None), (0.0, -1, -1, None, None))


def test_duplicates_are_sought_nearby_only(spread_out):
    listings, formed = spread_out
    found = {tuple(r) for r in matches.partner_duplicates(listings, _tree(*NEAR)).collect()}
    assert found == {("p1", 3 * i, 3 * i + 1) for i in range(40)}
    assert sum(formed) == 40 * (2 * 2 + 1)


def test_links_by_place_feature_are_sought_nearby_only(spark, spread_out, monkeypatch, scratch):
    listings, formed = spread_out
    monkeypatch.setattr(linking.learning, "saved_tree", lambda *_: _tree(*NEAR))
    responses = spark.createDataFrame([], "response_id long, address_key string, body string, fetched_at timestamp")
    found = linking.link_listings_with_places(listings, responses, f"{scratch}/model", f"{scratch}/matches")
    assert {tuple(r) for r in found.collect()} == {(3 * i + k, 3 * i + 2) for i in range(40) for k in range(2)}
    assert sum(formed) == 40 * 2
