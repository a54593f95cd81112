"""Current listings: arrival order and repeats do not matter; tombstones delete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgelink.operators import versions

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("listing_id bigint, partner string, hotel_name string, country string, city_name string, rank double, "
          "lat double, long double, exported_at timestamp, ingested_at timestamp, deleted boolean")


def _v(i, name, exp_h, ing_h, deleted=False):
    return (i, "p1", name, "FR", "Paris", 3.0, 1.0, 2.0, T + dt.timedelta(hours=exp_h), T + dt.timedelta(hours=ing_h), deleted)


ROWS = [
    _v(1, "old", 0, 1), _v(1, "new", 5, 6), _v(1, "new", 5, 90),   # re-delivery
    _v(2, "kept", 0, 1), _v(2, None, 3, 4, deleted=True),           # tombstone
    _v(3, "late", 10, 500), _v(3, "stale", 2, 3),                   # late arrival of the newest
    _v(4, "x", 1, 2), _v(4, "x", 1, 2),                             # exact repeat
]


def test_current_listings_rules(spark):
    for order in (ROWS, list(reversed(ROWS))):
        df = spark.createDataFrame(order, SCHEMA).repartition(3)
        got = {r.listing_id: r.hotel_name for r in versions.current_listings(df).collect()}
        assert got == {1: "new", 3: "late", 4: "x"}


def test_as_of_ignores_later_arrivals(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.listing_id: r.hotel_name for r in versions.listings_as_of(df, T + dt.timedelta(hours=100)).collect()}
    assert got == {1: "new", 3: "stale", 4: "x"}


def test_change_log(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.listing_id, r.field, r.old_value, r.new_value) for r in versions.listing_change_log(df).collect()}
    assert (1, "hotel_name", "old", "new") in got
    assert (2, "deleted", "false", "true") in got and (2, "hotel_name", "kept", None) in got
    assert not any(r[0] == 4 for r in got)


def test_changed_numbers_read_as_plain_decimals(spark):
    values = [5e-4, -1.25e-5, 12345678.5, 2e7, 0.1, 4.0, 1e-300]
    text = spark.createDataFrame([(v,) for v in values], "v double").select(versions._as_text(F.col("v"), "double"))
    assert [r[0] for r in text.collect()] == ["0.0005", "-0.0000125", "12345678.5", "20000000.0", "0.1", "4.0", "1.0E-300"]
