"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

import compare
from lodgelink.functions import tree as trees
from lodgelink.operators import candidates, versions
from lodgelink.sources import tables
from lodgelink.streaming import listings as streams


def _split_feed(spark, tables_dir, folder, parts=6):
    rows = tables.hotel_listings(spark, tables_dir).withColumn("_part", (F.rand(11) * parts).cast("int"))
    rows.write.partitionBy("_part").parquet(f"{folder}/staged")
    return [f"{folder}/staged/_part={i}" for i in range(parts)]


def _feed(spark, parts, source, upto):
    for i, p in enumerate(parts[:upto]):
        spark.read.parquet(p).repartition(1).write.mode("overwrite").parquet(f"{source}/file={i}")


def test_current_listings_survive_restart(spark, odd, scratch):
    parts = _split_feed(spark, odd, scratch)
    schema = tables.hotel_listings(spark, odd).schema
    source = f"{scratch}/source"
    _feed(spark, parts, source, 3)
    stream = streams.versions_stream(spark, f"{source}/*/*.parquet", schema, max_files_per_trigger=1)
    streams.start_current_listings(stream, f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    _feed(spark, parts, source, len(parts))
    stream = streams.versions_stream(spark, f"{source}/*/*.parquet", schema, max_files_per_trigger=2)
    streams.start_current_listings(stream, f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    cols, got = compare.spark_rows(streams.read_current_listings(spark, f"{scratch}/table"))
    _, want = compare.spark_rows(versions.current_listings(tables.hotel_listings(spark, odd)).select(*cols))
    assert got == want


def test_matches_survive_restart(spark, tiny, scratch):
    parts = _split_feed(spark, tiny, scratch, parts=4)
    schema = tables.hotel_listings(spark, tiny).schema
    source = f"{scratch}/source"
    tree = trees.load_tree(tables.tree_nodes(spark, tiny))
    for arrived in (2, len(parts)):
        _feed(spark, parts, source, arrived)
        stream = streams.versions_stream(spark, f"{source}/*/*.parquet", schema, max_files_per_trigger=1)
        streams.start_link_listings(stream, tree, f"{scratch}/links", f"{scratch}/ckpt-links").awaitTermination()
    got = {tuple(r) for r in streams.read_matches(spark, f"{scratch}/links").collect()}
    current = versions.current_listings(tables.hotel_listings(spark, tiny))
    want = {tuple(r) for r in candidates.link_with_tree(current, tree).collect()}
    assert got == want


def test_daily_counts_in_arrival_order(spark, sf001, scratch):
    """Files arrive in ingestion order, the stream stops after each; rows within the lateness bound all count."""
    rows = tables.hotel_listings(spark, sf001)
    delay = F.unix_seconds("ingested_at") - F.unix_seconds("exported_at")
    rows = rows.where(delay < 30 * 86400)
    bucket = F.floor((F.unix_seconds("ingested_at") - 1767225600) / (45 * 86400)).cast("int")
    source = f"{scratch}/source"
    for b in sorted(r[0] for r in rows.select(bucket.alias("b")).distinct().collect()):
        rows.where(bucket == b).repartition(1).write.parquet(f"{source}/file={b:03d}")
        stream = streams.versions_stream(spark, f"{source}/*/*.parquet", rows.schema, max_files_per_trigger=1)
        streams.start_daily_export_counts(stream, f"{scratch}/days", f"{scratch}/ckpt-days").awaitTermination()
    cols, got = compare.spark_rows(streams.read_daily_export_counts(spark, f"{scratch}/days"))
    want_df = rows.groupBy("partner", F.window("exported_at", "1 day").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("listing_id").alias("listings"),
        F.count(F.when(F.col("deleted"), 1)).alias("tombstones"))
    _, want = compare.spark_rows(want_df.select(*cols))
    assert got == want
