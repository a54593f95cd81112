"""Parsing raw export lines: validity, row ids and quarantine."""

from __future__ import annotations

from lodgelink.sources import feeds

# Made-up export lines; the last partner lines are deliberately malformed.
LINES = [
    (1, "partner1", "p1.csv", 1, "﻿A Hotel,FR,Paris,3,1,2"),
    (2, "partner1", "p1.csv", 2, '"A,FR,,3,1,2'),
    (3, "partner1", "p1.csv", 3, "A,FR,P,3,1,2,x"),
    (4, "partner1", "p1.csv", 4, "A,FR,P,,1,2"),
    (5, "partner1", "p1.csv", 5, "A,FR,P"),
    (6, "partner1", "p1.csv", 6, ""),
    (7, "partner1", "p1.csv", 7, "A,FR,P,4*,1,2"),
    (8, "partner1", "p1.csv", 8, "A,FR,P, 4.5 ,1e1,-2.\r"),
    (9, "training", "t.csv", 1, "a_hotel_name,a_country,a_city_name,a_rank,a_lat,a_long,b,c,d,e,f,g"),
    (10, "training", "t.csv", 2, "A,FR,P,3,1,2,B,FR,P,3,1,2"),
    (11, "training", "t.csv", 3, "A,FR,P,3,1,2,B,FR,P,n/a,1,2"),
]
SCHEMA = "line_id bigint, feed string, file_name string, line_no bigint, line string"


def test_partner_rows(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    got = {r.row_id: r for r in feeds.read_listings(lines).collect()}
    assert sorted(got) == [2, 3, 4, 9]
    assert got[2].hotel_name == "﻿A Hotel"
    assert got[3].hotel_name == '"A' and got[3].city_name == ""
    assert got[9].rank == 4.5 and got[9].lat == 10.0 and got[9].long == -2.0


def test_training_rows_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    pairs = feeds.read_labeled_pairs(lines).collect()
    assert [(p.line_no, p.label, p.b_hotel_name) for p in pairs] == [(2, 1, "B")]
    bad = {r.line_id: r.reason for r in feeds.quarantine(lines).collect()}
    assert bad == {4: "bad_number", 5: "too_few_fields", 6: "too_few_fields", 7: "bad_number", 11: "bad_number"}
    accepted = feeds.read_listings(lines).count() + len(pairs)
    assert accepted + len(bad) == len(LINES) - 1  # the training header is skipped
