"""Shards: nothing lost, gapless slots, near-equal bytes, odd rows."""

from __future__ import annotations

from collections import defaultdict

from lodgelink.llm.sharding import shard_rows
from pyspark.sql import functions as F


def _check(rows, size, n_shards, tolerance=0.001):
    placed = shard_rows(rows, size, n_shards, tolerance).collect()
    assert sorted(map(str, (r.row for r in placed))) == sorted(map(str, rows.collect()))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(n_shards))
    return [sizes[i] for i in range(n_shards)]


def test_sizes_are_near_equal(spark):
    rows = spark.range(20_000).select("id", (F.pmod(F.hash("id"), F.lit(900)) + 1).alias("slot"))
    sizes = _check(rows, F.col("slot"), 7)
    share = sum(sizes) / 7
    assert max(abs(s - share) for s in sizes) <= max(2 * 0.001 * share, 2 * 900)


def test_repeated_rows_are_spread(spark):
    rows = spark.range(6_000).select(F.when(F.col("id") % 3 > 0, F.lit(5)).alias("shard"), F.lit("same").alias("text"))
    sizes = _check(rows, F.lit(10), 4)
    assert max(sizes) - min(sizes) <= 200


def test_one_huge_row_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 10**9), (2, 1), (3, None), (None, 4), (5, 0)], "id long, size long")
    _check(rows, F.col("size"), 3)
    _check(rows, F.col("size"), 1)
    _check(rows.limit(0), F.col("size"), 3)
