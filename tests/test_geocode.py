"""Strict decoding of stored geocoder answers and the same_place feature."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lodgelink.operators import geocode

BOX = {"northeast": {"lat": 1.0, "lng": 2.0}, "southwest": {"lat": 0.5, "lng": 1.5}}


def _result(place, **drop):
    r = {"address_components": [{"long_name": "X", "short_name": "X", "types": ["locality"]}],
         "formatted_address": "X", "geometry": {"location": {"lat": 1, "lng": 2}, "location_type": "APPROXIMATE",
                                                 "viewport": BOX},
         "partial_match": False, "place_id": place, "types": ["lodging"]}
    for k in drop:
        r.pop(k)
    return r


# Made-up geocoder bodies covering valid, empty, partial and broken answers.
BODIES = [
    (1, "K1", json.dumps({"results": [_result("P1")], "status": "OK"})),
    (2, "K2", json.dumps({"results": [], "status": "ZERO_RESULTS"})),
    (3, "K3", json.dumps({"results": [_result("P3", partial_match=1)], "status": "OK"})),
    (4, "K4", "<html>error</html>"),
    (5, "K5", json.dumps({"results": [_result("P5")], "status": "OK"})[:-5]),
    (6, "K6", None),
    (7, "K7", json.dumps({"results": [_result("P7")], "status": "OK"}, indent=2)),
    (8, "K8", json.dumps({"results": [dict(_result("P8"), geometry={"location_type": "X", "viewport": BOX, "bounds": BOX})],
                          "status": "OK"})),
    (9, "K9", json.dumps({"results": [_result("P9"), _result("P9b", place_id=None)], "status": "OK"})),
    (10, "K10", json.dumps({"results": [dict(_result("P10"), place_id=None)], "status": "OK"})),
    (11, "K11", json.dumps({"status": "OK"})),
    (12, "K12", json.dumps({"results": [_result("P12")], "status": "OK"}) + " and more"),
    (13, "K13", "  " + json.dumps({"results": [], "status": "ZERO_RESULTS"}) + "\n"),
    (14, "K14", str({"results": [], "status": "OK"})),
    (15, "K15", '{"results": [], "status": "OK"} {"results": [], "status": "OK"}'),
    (16, "K16", json.dumps({"results": [_result(5)], "status": "OK"})),
    (17, "K17", json.dumps({"results": [_result({"a": 1})], "status": "OK"})),
    (18, "K18", '{"results": [], "status": 1}'),
    (19, "K19", json.dumps({"results": [_result("P")], "status": "OK"}).replace("0.5", "NaN")),
    (21, "K21", json.dumps({"results": [dict(_result("P21"), types=[1, 2])], "status": "OK"})),
    (22, "K22", json.dumps({"results": [dict(_result("P22"), types=["a", 1])], "status": "OK"})),
    (23, "K23", json.dumps({"results": [dict(_result("P23"), address_components=[{"long_name": "X", "short_name": "X", "types": [1]}])], "status": "OK"})),
    (24, "K24", json.dumps({"results": [dict(_result("P24"), types=[], more={"status": 5, "lat": "x"})], "status": "OK", "place_id": 7, "more": [{"lng": True}]})),
    (25, "K25", json.dumps({"results": [dict(_result("P25"), geometry={"location_type": "X", "viewport": BOX, "bounds": None})], "status": "OK"})),
    (26, "K26", json.dumps({"results": [dict(_result("P26"), geometry={"location_type": "X", "viewport": BOX, "bounds": {}})], "status": "OK"})),
    (27, "K27", json.dumps({"results": {"0": _result("P27")}, "status": "OK"})),
    (28, "K28", '{"results": [], "status": "OK"}} {'),
    (29, "K29", json.dumps([{"results": [], "status": "OK"}])),
    (20, "K20", json.dumps({"results": [_result("P")], "status": "OK"}).replace("0.5", '"NaN"')),
]


def _responses(spark, rows):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, k, b, t) for i, k, b in rows],
                                 "response_id bigint, address_key string, body string, fetched_at timestamp")


def test_parse_is_strict(spark):
    parsed = {r.response_id: r for r in geocode.parse_geocode_responses(_responses(spark, BODIES)).collect()}
    valid = {i for i, r in parsed.items() if r.valid}
    assert valid == {1, 2, 7, 8, 13, 24, 25}
    assert parsed[1].first_place_id == "P1" and parsed[1].n_results == 1 and parsed[1].first_partial_match is False
    assert parsed[2].first_place_id is None and parsed[2].n_results == 0
    assert parsed[4].status is None and parsed[4].n_results is None


def test_latest_prefers_newest_valid(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "K", json.dumps({"results": [_result("OLD")], "status": "OK"}), t0),
            (2, "K", "not json", t0 + dt.timedelta(days=2)),
            (3, "K", json.dumps({"results": [_result("NEW")], "status": "OK"}), t0 + dt.timedelta(days=1)),
            (4, "J", "not json", t0)]
    df = spark.createDataFrame(rows, "response_id bigint, address_key string, body string, fetched_at timestamp")
    got = {r.address_key: (r.response_id, r.valid, r.first_place_id)
           for r in geocode.latest_geocode_response(geocode.parse_geocode_responses(df)).collect()}
    assert got == {"K": (3, True, "NEW"), "J": (4, False, None)}


def test_same_place_is_never_null(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "a"), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(geocode.same_place(F.col("x"), F.col("y"))).collect()] == [1, 0, 0, 0]


def test_repaired_coordinates(spark):
    """Made up for the test: a found place, an answer without results, an invalid one, none at all, and a shared key."""
    names = {1: "Sol", 2: "Luna", 3: "Mar", 4: "Nube", 5: "Sol"}
    listings = spark.createDataFrame([(i, "p1", n, "Rome") for i, n in names.items()], "listing_id long, partner string, hotel_name string, city_name string")
    keys = {r.listing_id: r.address_key for r in geocode.listing_keys(listings).collect()}
    invalid = spark.createDataFrame([(i, "p1", "missing") for i in names], "listing_id long, partner string, problem string")
    bodies = [(1, keys[1], json.dumps({"results": [_result("P"), _result("Q")], "status": "OK"})),
              (2, keys[2], json.dumps({"results": [], "status": "ZERO_RESULTS"})), (3, keys[3], "<html>")]
    found = geocode.repair_coordinates(invalid, listings, _responses(spark, bodies))
    assert sorted(map(tuple, found.collect())) == [
        (1, "p1", "missing", 0.75, 1.75), (2, "p1", "missing", None, None), (3, "p1", "missing", None, None),
        (4, "p1", "missing", None, None), (5, "p1", "missing", 0.75, 1.75),
    ]
