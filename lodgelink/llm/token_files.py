"""Files of token ids, packed by a range asymmetric numeral system.

A folder holds ``frequencies``, one table of how often each id occurs, shared by all
blocks, and ``blocks``. A block packs the ids of consecutive documents on its own.
``LANES`` interleaved states take turns at its ids, so that encoding and decoding work
on whole arrays. Every ``MARK`` ids the states and the place in the packed words are
kept as a checkpoint, with a checksum of the ids up to the next one. Blocks decode in
parallel, and a reader that wants few documents starts at the checkpoint before them.
Blocks are rows of a Parquet table, which any storage that Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Ids after which a block is closed at the end of a document.
BLOCK = 1 << 20

#: States of a block, and ids between its checkpoints.
LANES, MARK = 2048, 1 << 18

#: States stay at or above this; what would overflow leaves as 32-bit words.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Segment(NamedTuple):
    """The packed ids between two checkpoints."""

    states: bytes
    words: bytes
    crc32: int


class Coder:
    """Packs and unpacks ids by fixed frequencies."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        """``ids`` are distinct and occur ``counts`` times; no other id can be packed."""
        ids = np.asarray(ids, np.int64)
        bits = max(16, len(ids).bit_length() + 4)
        spare, total = (1 << bits) - len(ids), int(np.sum(counts, dtype=object))
        share = np.array([1 + spare * int(n) // total for n in counts], np.int64)
        if len(ids):
            share[np.argmax(share)] += (1 << bits) - share.sum()
        self._bits, self._size = np.uint64(bits), np.uint64(1 << bits)
        self._ids = np.repeat(ids, share)  # by place: the id that owns it
        size = int(ids.max(initial=-1)) + 1
        self._share, self._first = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self._share[ids], self._first[ids] = share, np.cumsum(share) - share

    def pack(self, ids: np.ndarray) -> list[Segment]:
        """Segments of at most ``MARK`` ids. Ids are taken from last to first, as they come out in reverse."""
        states, segments = np.full(LANES, _LOW), []
        for start in range((len(ids) - 1) // MARK * MARK, -1, -MARK):
            part, words = ids[start : start + MARK], []
            shares, firsts = self._share.take(part), self._first.take(part)
            for at in range((len(part) - 1) // LANES * LANES, -1, -LANES):
                share = shares[at : at + LANES]
                state = states[: len(share)]
                full = np.flatnonzero(state >> (np.uint64(63) - self._bits) >= share)
                leaving = state.take(full)
                words.append(leaving.astype("<u4"))
                state[full] = leaving >> _WORD
                times = state // share
                state += times * (self._size - share) + firsts[at : at + LANES]
            packed = np.concatenate(words[::-1]).tobytes()
            segments.append(Segment(states.astype("<u8").tobytes(), packed, zlib.crc32(part.astype("<u4").tobytes())))
        return segments[::-1]

    def unpack(self, segment: Segment, n: int) -> np.ndarray:
        """The ``n`` ids of a segment; raises ``ValueError`` if they differ from what was packed."""
        states = np.frombuffer(segment.states, "<u8").astype(np.uint64)
        words, read = np.frombuffer(segment.words, "<u4"), 0
        ids, last = np.empty(n, "<u4"), self._size - np.uint64(1)
        for at in range(0, n, LANES):
            state = states[: n - at]
            place = state & last
            found = self._ids.take(place.view(np.int64))
            ids[at : at + LANES] = found
            state >>= self._bits
            state *= self._share.take(found)
            state += place - self._first.take(found)
            low = np.flatnonzero(state < _LOW)
            state[low] = state.take(low) << _WORD | words[read : read + len(low)]
            read += len(low)
        if zlib.crc32(ids.tobytes()) != segment.crc32:
            raise ValueError("a block of token ids is damaged")
        return ids


def _frequencies(tokens: DataFrame, width: int) -> DataFrame:
    """How often each id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["token_ids"]:
                found = np.bincount(np.frombuffer(ids.as_py() or b"", f"<u{width}"), minlength=len(total))
                found[: len(total)] += total
                total = found
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["id", "n"])

    return tokens.select("token_ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _coder(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()  # at most one row for each id of the vocabulary
    return np.array([r.id for r in rows], np.int64), np.array([r.n for r in rows], np.int64)


def write_token_files(tokens: DataFrame, path: str, width: int = 4) -> None:
    """Write documents with ``key`` and ``token_ids`` to a new folder, in ascending order of the key.

    The ids are little-endian unsigned integers of ``width`` bytes and should come from
    a vocabulary, as they index tables. ``tokens`` should be cheap to read, since it is
    read several times. Null ids count as none. Documents with a null key come first;
    those that repeat a key follow each other, the shortest first.
    """
    spark = tokens.sparkSession
    _frequencies(tokens, width).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(_coder(spark, path))  # bounded by the vocabulary
    ids = F.coalesce("token_ids", F.lit(b""))
    # Spark samples what it sorts by, so the ids stand for themselves by length and hash.
    ordered = tokens.select("key", ids.alias("token_ids"), F.octet_length(ids).alias("size"), F.xxhash64(ids).alias("hash"))
    ordered = ordered.orderBy("key", "size", "hash")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "key", "token_ids")
    schema = ordered.select(
        "part", F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("n_tokens"),
        F.array("key").alias("keys"), F.array(F.lit(0).cast("long")).alias("sizes"),
        F.array(F.struct(F.lit(b"").alias("states"), F.lit(b"").alias("words"), F.lit(0).cast("long").alias("crc32"))).alias("segments"),
    ).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = Coder(*shared.value), 0
        part, keys, held, size = None, [], [], 0

        def close() -> pa.RecordBatch:
            segments = coder.pack(np.frombuffer(b"".join(held), f"<u{width}"))
            row = [part, first, size, pa.concat_arrays(keys), [len(x) // width for x in held], [s._asdict() for s in segments]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(keys[0].type), pa.list_(pa.int64()), _SEGMENTS]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=schema.names)

        for batch in batches:
            for i, ids in enumerate(batch["token_ids"]):
                part = batch["part"][i].as_py()
                keys.append(batch["key"].slice(i, 1))
                held.append(ids.as_py())
                size += len(held[-1]) // width
                if size >= BLOCK:
                    yield close()
                    first, keys, held, size = first + size, [], [], 0
        if keys:
            yield close()

    ordered.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")


_SEGMENTS = pa.list_(pa.struct([("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]))


def read_token_files(spark: SparkSession, path: str, places: tuple[int, int] | None = None) -> DataFrame:
    """``key, start, token_ids`` of every document, with ids of four bytes; ``start`` counts the ids of all documents before it.

    With ``places``, only the documents that hold the ids from the first place up to, but
    not including, the second are read, from the checkpoints around them.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(_coder(spark, path))  # bounded by the vocabulary
    # One row for each partition that was written.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))
    if places:
        placed = placed.where((F.col("start") + F.col("n_tokens") > places[0]) & (F.col("start") < places[1]))
    placed = placed.select("start", "keys", "sizes", "segments")
    schema = placed.select(F.col("keys")[0].alias("key"), "start", F.lit(b"").alias("token_ids")).schema

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*shared.value)
        for batch in batches:
            for start, keys, sizes, segments in zip(*(batch[c] for c in ("start", "keys", "sizes", "segments"))):
                start, sizes = start.as_py(), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                wanted = np.arange(len(sizes))
                if places:
                    wanted = np.flatnonzero((sizes > 0) & (start + ends > places[0]) & (start + ends - sizes < places[1]))
                if not len(wanted):
                    continue
                low, high = int((ends - sizes)[wanted[0]]), int(ends[wanted[-1]])
                marks = range(low // MARK, -(-high // MARK))
                total = int(ends[-1])
                ids = [coder.unpack(Segment(**segments[i].as_py()), min(MARK, total - i * MARK)) for i in marks]
                data, skipped = b"".join(x.tobytes() for x in ids), marks.start * MARK
                found = [data[4 * (e - n - skipped) : 4 * (e - skipped)] for e, n in zip(ends[wanted].tolist(), sizes[wanted].tolist())]
                columns = [keys.values.take(pa.array(wanted)), pa.array(start + (ends - sizes)[wanted]), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return placed.mapInArrow(unpack, schema)
