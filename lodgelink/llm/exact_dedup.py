"""Exact deduplication against an index of all digests seen before.

The distinct digests of the history are dealt to buckets by their own first
bytes. Each bucket gets a minimal perfect hash: a chain of bit arrays in which
every digest owns one bit, whose rank is the digest's slot. A slot holds the full
digest and the row to keep, so a lookup reads one slot and compares all 32 bytes;
a digest that was never indexed is always recognised as new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Digests that one bucket holds on average; sets the number of buckets.
BUCKET_DIGESTS = 20_000

#: Rows of one bucket that are looked up together; a bucket with more is copied for each such part.
LOOKUP_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER).cast("binary"), 256))


class PerfectHash:
    """A minimal perfect hash over distinct 32-byte digests, given as rows of four 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, first = words, 0
        while len(left):
            size = 2 * len(left) + 1
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, first + np.cumsum(alone) - 1))
            first += int(alone.sum())
            left = left[~alone[place]]

    @staticmethod
    def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.random.default_rng(level).integers(0, 2**63, 4, np.uint64) * np.uint64(2) + np.uint64(1)
        mixed = (words * odd).sum(axis=1, dtype=np.uint64)
        mixed ^= mixed >> np.uint64(29)
        mixed *= odd[0]
        return (mixed >> np.uint64(20)) % np.uint64(size)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; any slot, or -1, for one that was not indexed."""
        found = np.full(len(words), -1, np.int64)
        left = np.arange(len(words))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(words[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = rank[place[hit]]
            left = left[~hit]
        return found


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket part, each part's indexed digests first."""
    index, part, slots, keep, size = None, None, None, None, None
    held: list[pa.RecordBatch] = []

    def answer(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(rows["digest"])
        slot = index.slots(words)
        same = slot >= 0
        same[same] = (slots[slot[same]] == words[same]).all(axis=1)
        known = pa.array(np.where(same, slot, 0), mask=~same)
        columns = [rows["row_key"], rows["digest"], keep.take(known), size.take(known)]
        return pa.RecordBatch.from_arrays(columns, names=["row_key", "digest", "keep_key", "n_seen"])

    for batch in batches:
        codes = batch["part"].to_numpy()
        for rows in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(codes)) + 1):
            if not len(rows):
                continue
            group = batch.slice(rows[0], len(rows))
            if codes[rows[0]] != part:
                part, index, held = codes[rows[0]], None, []
            n_indexed = int(np.sum(group["is_row"].to_numpy(zero_copy_only=False) == 0))
            if n_indexed:
                held.append(group.slice(0, n_indexed))
            if n_indexed < len(rows):
                if index is None:
                    names = ["digest", "row_key", "n_seen"]
                    table = pa.Table.from_batches([h.select(names) for h in held or [group.slice(0, 0)]]).combine_chunks()
                    words = _words(table["digest"])
                    index = PerfectHash(words)
                    order = np.argsort(index.slots(words))
                    slots, keep, size = words[order], table["row_key"].take(order), table["n_seen"].take(order)
                    keep, size = keep.combine_chunks(), size.combine_chunks()
                yield answer(group.slice(n_indexed))


def index_digests(rows: DataFrame, key: str = "row_key", digest: str = "digest") -> DataFrame:
    """The distinct digests with their largest key and number of rows, as a written table."""
    known = rows.groupBy(F.col(digest).alias("digest")).agg(
        F.max(key).alias("row_key"), F.count(F.lit(1)).alias("n_seen")
    )
    return stage(known, "digests")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Each row's ``row_key`` and ``digest`` with ``keep_key`` and ``n_seen`` of the index, null where it is new.

    The parts of a bucket with very many rows (a text that a third of the corpus
    repeats) are looked up apart, each beside its own copy of the bucket.
    """
    n_buckets = max(1, index.count() // BUCKET_DIGESTS)
    bucket = F.pmod(F.xxhash64("digest"), F.lit(n_buckets))
    asked = rows.select("row_key", "digest", bucket.alias("bucket"))
    parts = asked.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / LOOKUP_ROWS).cast("int").alias("parts"))
    kind = {"is_row": F.lit(0), "n_seen": F.col("n_seen")}
    held = (
        index.withColumn("bucket", bucket)
        .join(parts, "bucket")
        .withColumn("spread", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bucket", "spread", *(c.alias(n) for n, c in kind.items()), "row_key", "digest")
    )
    asked = asked.join(parts, "bucket").select(
        "bucket", F.pmod(F.xxhash64("row_key"), F.col("parts")).cast("int").alias("spread"),
        F.lit(1).alias("is_row"), F.lit(None).cast("long").alias("n_seen"), "row_key", "digest",
    )
    together = (
        held.unionByName(asked)
        .withColumn("part", F.xxhash64("bucket", "spread"))
        .repartition("part")
        .sortWithinPartitions("part", "is_row")
        .select("part", "is_row", "n_seen", "row_key", "digest")
    )
    schema = rows.select("row_key", "digest", F.col("row_key").alias("keep_key"), F.lit(0).cast("long").alias("n_seen")).schema
    for field in schema:
        field.nullable = True
    return together.mapInArrow(_look_up, schema)


def find_repeats(
    docs: DataFrame, history: DataFrame | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Which row stays for each row of ``docs``: ``row_key, digest, keep_key, n_seen, kept``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. A text that ``history`` (a table made by ``index_digests``) holds is a
    repeat of the row found there. Of new texts that equal each other, the row with
    the largest key stays. ``n_seen`` is the number of equal rows in the table that
    holds the kept one. Rows that repeat both key and text are one document and are
    marked alike. A null key stays only if all equal texts have null keys.
    """
    rows = docs.select(F.col(key).alias("row_key"), text_digest(F.col(text)).alias("digest"))
    own = F.col("row_key").eqNullSafe(F.col("keep_key"))
    if history is None:
        rows = stage(rows, "digests")
        return look_up(rows, index_digests(rows)).withColumn("kept", own)
    known = stage(look_up(rows, history), "known")
    new = known.where(F.col("n_seen").isNull()).select("row_key", "digest")
    repeats = known.where(F.col("n_seen").isNotNull()).withColumn("kept", F.lit(False))
    return repeats.unionByName(look_up(new, index_digests(new)).withColumn("kept", own))


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    kept = find_repeats(docs, key=key, text=text).where("kept").select(
        F.col("row_key").alias("_key"), F.col("digest").alias("_digest")
    )
    rows = docs.withColumn("_digest", text_digest(F.col(text)))
    same = rows["_digest"].eqNullSafe(kept["_digest"]) & rows[key].eqNullSafe(kept["_key"])
    return rows.join(kept.distinct(), same, "left_semi").dropDuplicates(["_digest"]).drop("_digest")
