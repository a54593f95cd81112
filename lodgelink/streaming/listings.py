"""Structured Streaming jobs over the listing feed.

The listing feed (versions of partner listings) is read as a file stream. The
state that must survive restarts lives in Spark's checkpointed state store:

* the latest version per listing is a streaming aggregation (``max_by`` over
  ``(exported_at, ingested_at)``) in update mode, so each micro-batch emits
  only the listings it touched, with their newest version so far;
* daily export counts are a windowed aggregation on ``exported_at`` with a
  40-day watermark, so late rows still update their day and older state is
  dropped.

Every micro-batch is written by ``foreachBatch`` to its own ``batch=<id>``
folder with overwrite, so a batch replayed after a failure replaces its own
output and nothing is doubled. The current table is a view over those folders
that keeps, per key, the newest row; it never rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgelink.functions import tree as trees
from lodgelink.operators import versions
from lodgelink.plans.linking import relink_changed

LATENESS = "40 days"
DAY = "1 day"


def versions_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing versions arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_version_updates(stream: DataFrame) -> DataFrame:
    """Streaming upsert: per listing, its newest version seen so far (tombstones kept)."""
    cols = [c for c in versions.VERSION_COLUMNS if c != "listing_id"]
    latest = F.max_by(F.struct(*cols), versions.version_order())
    return stream.groupBy("listing_id").agg(latest.alias("v")).select(
        "listing_id", *[F.col(f"v.{c}").alias(c) for c in cols]
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """Latest version per listing (tombstones kept) from the written batches."""
    changes = spark.read.parquet(f"{table}/changes").drop("batch")
    return versions.latest_versions(changes)


def read_current_listings(spark: SparkSession, table: str) -> DataFrame:
    """The maintained current listing table."""
    return versions.live(read_state(spark, table))


def start_current_listings(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the current listings of everything streamed so far."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{table}/changes", batch_id)

    writer = latest_version_updates(stream).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_matches(spark: SparkSession, table: str) -> DataFrame:
    """Current match table: matches found in a batch no later than any touch of their ids."""
    found = spark.read.parquet(f"{table}/found")
    touched = spark.read.parquet(f"{table}/listings/changes").groupBy("listing_id").agg(F.max("batch").alias("last"))
    ta = touched.select(F.col("listing_id").alias("id_a"), F.col("last").alias("last_a"))
    tb = touched.select(F.col("listing_id").alias("id_b"), F.col("last").alias("last_b"))
    return (
        found.join(ta, "id_a", "left").join(tb, "id_b", "left")
        .where((F.col("batch") >= F.coalesce("last_a", F.lit(-1))) & (F.col("batch") >= F.coalesce("last_b", F.lit(-1))))
        .select("id_a", "id_b")
        .distinct()
    )


def start_link_listings(stream: DataFrame, tree: trees.Tree, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a match table up to date as listing versions stream in.

    Per micro-batch: the touched listings are upserted into ``table/listings``,
    then relinked against the current listings of the other partner; the batch
    records the matches found for them. A match stays
    current until one of its listings is touched again.
    """
    spark = stream.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{table}/listings/changes", batch_id)
        current = read_current_listings(spark, f"{table}/listings")
        touched = spark.read.parquet(f"{table}/listings/changes/batch={batch_id}").select("listing_id")
        _write_batch(relink_changed(current, touched, tree), f"{table}/found", batch_id)

    writer = latest_version_updates(stream).writeStream.outputMode("update").foreachBatch(refresh)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_count_updates(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Running counts per partner, UTC export day and listing, late rows included."""
    return (
        stream.withWatermark("exported_at", lateness)
        .groupBy("partner", F.window("exported_at", DAY).alias("w"), "listing_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("deleted"), 1)).alias("tombstones"))
        .select("partner", F.col("w.start").alias("window_start"), "listing_id", "versions", "tombstones")
    )


def start_daily_export_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def save(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    writer = daily_count_updates(stream).writeStream.outputMode("update").foreachBatch(save)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_export_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per partner and day: versions, distinct listings, tombstones."""
    rows = spark.read.parquet(table)
    newest = rows.groupBy("partner", "window_start", "listing_id").agg(
        F.max_by(F.struct("versions", "tombstones"), "batch").alias("c")
    )
    return newest.groupBy("partner", "window_start").agg(
        F.sum("c.versions").alias("versions"),
        F.count(F.lit(1)).alias("listings"),
        F.sum("c.tombstones").alias("tombstones"),
    )
