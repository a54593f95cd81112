"""Raw export files: line numbers in file order over many splits; pair sides round trip."""

from __future__ import annotations

import os

from lodgelink.operators import cleaning
from lodgelink.sources import feeds, tables


def test_line_numbers_follow_file_order(spark, scratch):
    # Made-up export files; the second one is large enough to be read in several splits.
    small = ["Hotel A,FR,Paris,3,1,2", "Hotel B,FR,Paris,4,1,2", ""]
    big = [f"Name {i},ES,Madrid,{i % 5},{i}.5,{i}.25" for i in range(4000)]
    os.makedirs(f"{scratch}/p1", exist_ok=True)
    with open(f"{scratch}/p1/a.csv", "w") as f:
        f.write("\n".join(small) + "\n")
    with open(f"{scratch}/p1/b.csv", "w") as f:
        f.write("\n".join(big) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = feeds.read_text_lines(spark, {"partner1": f"{scratch}/p1"})
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a.csv", i + 1): v for i, v in enumerate(small)}
    want.update({("b.csv", i + 1): v for i, v in enumerate(big)})
    assert got == want
    ids = [r.line_id for r in lines.collect()]
    assert len(set(ids)) == len(ids)
    rows = feeds.read_listings(lines).where("file_name = 'b.csv' AND row_id = 1002").first()
    assert rows.hotel_name == "Name 1000"


def test_pair_sides_round_trip(spark, sf001):
    pairs = cleaning.one_per_pair(tables.labelled_pairs(spark, sf001))
    back = cleaning.pairs_from_sides(cleaning.split_pair_sides(pairs))
    cols = back.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pairs.select(*cols).collect()))
