"""Jobs over a small folder of tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from lodgelink.plans import queries as jobs
from test_geocode import _result

UTC = dt.timezone.utc
SPRING, AUTUMN = dt.datetime(2026, 5, 1, tzinfo=UTC), dt.datetime(2026, 11, 1, tzinfo=UTC)

# Made up for the tests: id, partner, name, country, city, rank, lat, long, arrival, deleted.
LISTINGS = [
    (1, "p1", "Hotel Sol", "Spain", "Madrid", 4.0, 40.0, -3.0, SPRING, False),
    (2, "p2", "SOL", "Spain", "MADRID", 4.0, 40.01, -3.0, SPRING, False),
    (3, "p1", "Hotel Sol", "Spain", "Madrid", 3.0, 40.02, -3.0, AUTUMN, False),  # the first listing once more, late
    (4, "p2", "Luna", "Spain", "Paris", 4.0, 40.0, -3.0, SPRING, False),
    (5, "p1", "Mar", "Italy", "Roma", 3.0, 41.0, 12.0, SPRING, False),
    (6, "p2", "Nube", "Spain", "X", 3.0, None, -3.0, SPRING, False),
    (7, "p1", "Luna", None, "Lyon", 4.0, 40.0, -3.0, SPRING, False),
    (8, "p2", "Mar", "Italy", "Roma", 3.0, 41.0, 12.0, SPRING, False),
    (8, "p2", "Mar", "Italy", "Roma", 3.0, 41.0, 12.0, AUTUMN, True),  # withdrawn: its match ends
    (9, "p1", "Rio", "Spain", "Münster", 2.0, 0.0, 0.0, SPRING, False),
    (10, "p2", "Rio Rio", "Spain", "Munster", 2.0, 95.0, 0.0, SPRING, False),
    (11, "p1", "Far Inn", "Spain", "Vigo", 2.0, 60.0, -3.0, SPRING, False),
    (12, "p1", "Luna", "Spain", "Lyon", 4.0, 40.0, -3.0, SPRING, False),
    (12, "p1", "Luna", "Spain", "Lyon", 4.0, 45.0, -3.0, AUTUMN, False),  # moves away from its match
]

# Names within 0.3 and places within 0.1 degrees are the same hotel.
TREE = [
    (0, 0.0, 0.5, 0.1, 1, 2, (0, [0.3], -1)), (1, 0.0, 0.5, 0.1, 3, 4, (1, [0.1], -1)),
    (2, 0.0, 0.0, 0.0, -1, -1, None), (3, 1.0, 0.0, 0.0, -1, -1, None), (4, 0.0, 0.0, 0.0, -1, -1, None),
]

SOL_A, SOL_B = ("Hotel Sol", "Spain", "Madrid", 4.0, 40.0, -3.0), ("SOL", "Spain", "MADRID", 4.0, 40.01, -3.0)
PAIRS = [
    (1, 1, 2, *SOL_A, *SOL_B), (1, 1, 2, *SOL_A, *SOL_B),  # loaded twice
    (2, 3, 2, "Luna", *SOL_A[1:2], "Paris", *SOL_A[3:], *SOL_B),
    (3, 1, 2, "Isla", *SOL_A[1:2], "Bilbao", *SOL_A[3:], *SOL_B),
    (4, None, None, *("Mar", "Italy", "Roma", 3.0, 41.0, 12.0) * 2),
    (5, None, 5, *("Mar", "Italy", "Roma", 3.0, 41.0, 12.0) * 2),
]


def _answer(status, *places):
    return json.dumps({"results": [_result(p) for p in places], "status": status})


RESPONSES = [
    (1, "SOL+Madrid", _answer("OK", "P")), (2, "SOL+MADRID", _answer("OK", "P", "Q")), (3, "LUNA+Paris", "<html>"),
    (4, "LUNA+Paris", None), (5, "MAR+Roma", _answer("ZERO_RESULTS")), (6, "ISLA+Bilbao", _answer("OK", "Q")),
]

LINES = [
    ("partner1", "a.csv", "Hotel Sol,Spain,Madrid,4,40.0,-3.0"), ("partner1", "a.csv", "Sol,Spain"),
    ("partner1", "a.csv", "Hotel Sol,spain,Madrid,4,40.0,-3.0"), ("partner1", "a.csv", "Hotel Sol,Spain,Madrid,4,40.0,-3.0"),
    ("partner2", "b.csv", "Luna,Spain,Paris,4,40.0,-3.0"), ("partner2", "b.csv", "SOL,Spain,MADRID,4,40.01,-3.0"),
]


@pytest.fixture(scope="module")
def hand_made(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    place = "hotel_name string, {0}country string, {0}city_name string, {0}rank double, {0}lat double, {0}long double"
    sides = ", ".join(f"{s}{place.format(s)}" for s in ("a_", "b_"))
    numbered = [(i, feed, name, 1 + sum(x[1] == name for x in LINES[:i]), line) for i, (feed, name, line) in enumerate(LINES)]
    tables = {
        "hotel_listings": ([(*r[:8], r[8], *r[8:]) for r in LISTINGS], f"listing_id long, partner string, {place.format('')}, "
                           "exported_at timestamp, ingested_at timestamp, deleted boolean"),
        "tree_nodes": (TREE, "id int, prediction double, impurity double, gain double, left_child int, right_child int, split "
                       "struct<feature_index:int, left_categories_or_threshold:array<double>, num_categories:int>"),
        "labelled_pairs": ([(*r, SPRING) for r in PAIRS], f"pair_id long, a_listing_id long, b_listing_id long, {sides}, labelled_at timestamp"),
        "geocode_responses": ([(*r, SPRING) for r in RESPONSES], "response_id long, address_key string, body string, fetched_at timestamp"),
        "feed_lines": (numbered, "line_id long, feed string, file_name string, line_no long, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


CITIES = {r[0]: r[4] for r in LISTINGS}
CANDIDATES = [(a, b) for a in (1, 3, 9, 11, 12) for b in (2, 4, 10)]


def test_place_feature_keeps_the_training_rows(spark, tiny):
    counts = ("train_pairs", "test_pairs", "positives", "negatives")
    plain, placed = (fit(spark, tiny).first() for fit in (jobs.fit_linker, jobs.fit_linker_with_place_feature))
    assert [plain[c] for c in counts] == [placed[c] for c in counts]
    assert 0 <= placed.test_error <= 0.1


def test_learned_links_are_candidates_and_find_known_matches(spark, tiny):
    found = {tuple(r) for r in jobs.link_listings_with_place_feature(spark, tiny).collect()}
    possible = {(r.id_a, r.id_b) for r in jobs.block_candidates(spark, tiny).collect()}
    known = spark.read.parquet(f"{tiny}/labelled_pairs.parquet").select("a_listing_id", "b_listing_id").distinct().collect()
    known = {tuple(r) for r in known} & possible
    assert found <= possible
    assert len(found & known) >= 0.6 * len(known) > 0


def test_whole_job_links_lines_of_one_country(spark, tiny):
    lines = {(r.file_name, r.row_id): r for r in jobs.read_listings(spark, tiny).collect()}
    found = jobs.match_hotels(spark, tiny).collect()
    assert found
    for r in found:
        a, b = lines[r.file_a, r.id_a], lines[r.file_b, r.id_b]
        assert (a.feed, b.feed, a.country) == ("partner1", "partner2", b.country)
