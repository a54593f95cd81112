"""Finding equal windows of consecutive tokens over a whole corpus.

A minimiser is the smallest hash among the short token runs inside a window; equal
windows have equal minimisers. The minimisers of all documents are counted first:
a window whose minimiser stands only once in the corpus has no equal and stays at
home. Of the others, consecutive windows that share their minimiser travel as one
packed string to the bucket that the minimiser names, so a window costs a few
tokens of traffic and not its whole length. All copies of a window meet in one
bucket, where they are ordered and compared token by token.

A short line that many documents have, each with other text around it, gives many
different windows one minimiser. Such frequent minimisers are found on a sample, and
their windows are dealt by a minimiser of longer runs, which reach beyond the line; if
that is frequent too, by one of still longer runs, at last by the whole window.

Before anything travels, each task settles the repeats among the documents it has
at hand and sends only the first copy of each minimiser and window. A passage that
a third of the corpus shares therefore reaches its bucket once per chunk of
documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Bytes of documents whose repeats are settled together before the shuffle. A longer document is a chunk of its own.
CHUNK_BYTES = 1_000_000

#: Bytes of documents for each bucket.
BUCKET_BYTES = 2_000_000

#: One document of so many is looked at to find frequent minimisers.
SAMPLED = 64

_ODD = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


class Tokens(NamedTuple):
    """A sequence of tokens; codes are equal exactly when tokens are."""

    codes: np.ndarray
    hashes: np.ndarray  # by code; depends on the token alone
    cut: Callable[[int, int], bytes]  # the text of tokens from, to


class Kind(NamedTuple):
    """What a token is, and the sizes that fit it."""

    read: Callable[[bytes], Tokens]
    count: Callable[[bytes], int]
    joint: bytes
    minimiser: int  # tokens hashed together
    digit: int  # tokens ordered in one pass


def _read_words(text: bytes) -> Tokens:
    words = text.split()
    known = dict.fromkeys(words)
    known = dict(zip(known, range(len(known))))
    codes = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    return Tokens(codes, hashes, lambda start, end: b" ".join(words[start:end]))


_BYTE_HASHES = np.fromiter((xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)), np.uint64, 256)

#: Runs of characters other than space and \t \n \v \f \r.
WORDS = Kind(_read_words, lambda text: len(text.split()), b" ", 4, 20)
BYTES = Kind(lambda text: Tokens(np.frombuffer(text, np.uint8), _BYTE_HASHES, lambda a, b: text[a:b]), len, b"", 32, 50)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(_ODD)
    x ^= x >> np.uint64(29)
    return x


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, put together from runs of doubling length."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    whole, covered = None, 0
    block, width, power = values, 1, _ODD
    while True:
        if length & width:
            if whole is None:
                whole = block
            else:
                n = len(values) - covered - width + 1
                whole = block[:n] * np.uint64(pow(_ODD, covered, 2**64)) + whole[width : width + n]
            covered += width
            if covered == length:
                return _mix(whole)
        block = block[:-width] * np.uint64(power) + block[width:]
        power, width = power * power & _MASK, 2 * width


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _equal(codes: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> bool:
    """Whether the windows at ``left`` equal those at ``right``; left ascends."""
    follows = np.zeros(len(left), bool)
    follows[1:] = (np.diff(left) == 1) & (np.diff(right) == 1)
    # After an equal pair of windows, the next pair along differs at most in its last token.
    if not (codes[left[follows] + length - 1] == codes[right[follows] + length - 1]).all():
        return False
    left, right = left[~follows], right[~follows]
    if not len(left):
        return True
    views, step = np.lib.stride_tricks.sliding_window_view(codes, length), max(1, 1_000_000 // length)
    return all(
        np.array_equal(views[left[i : i + step]], views[right[i : i + step]]) for i in range(0, len(left), step)
    )


def equal_windows(codes: np.ndarray, starts: np.ndarray, length: int, digit: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows that have an equal, group after group, and a mark at each group's first.

    Most-significant-digit passes order the suffixes at ``starts`` only as deep as
    ``length`` tokens, ``digit`` tokens at a time; a suffix that is alone in its
    group leaves after each pass. Within a group the starts ascend. Digits are
    compared by hash, and the groups then token by token; if hashes ever collide,
    the passes run again with other hashes.
    """
    seed = 0
    while True:
        random = np.random.default_rng(seed).integers(0, 2**64, int(codes.max(initial=0)) + 1, np.uint64)
        values = random[codes]
        left, group = starts, np.uint64(0)
        hashes = {width: rolling(values, width) for width in {min(digit, length), length % digit} - {0}}
        for depth in range(0, length, digit):
            key = _mix(hashes[min(digit, length - depth)][left + depth] ^ (group * np.uint64(3)))
            cell = (key >> np.uint64(62 - len(left).bit_length())).astype(np.int64)
            crowded = np.bincount(cell)[cell] > 1
            left, group = left[crowded], key[crowded]
        order = np.argsort(group, kind="stable")
        left, group = left[order], group[order]
        same = np.zeros(len(group) + 1, bool)
        same[1:-1] = group[1:] == group[:-1]
        repeated = same[1:] | same[:-1]
        left, first = left[repeated], ~same[:-1][repeated]
        later = np.flatnonzero(~first)
        pairs = np.argsort(left[later])
        if _equal(codes, left[later][pairs], left[later - 1][pairs], length):
            return left, first
        seed += 1


class _Runs(NamedTuple):
    """Token runs in the order of their documents and places: one entry for each run."""

    key: np.ndarray
    copy: np.ndarray
    start: np.ndarray
    n_tokens: np.ndarray


class _Blocks(NamedTuple):
    """Consecutive windows of one document with one minimiser."""

    minimiser: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, chosen: np.ndarray) -> _Blocks:
        return _Blocks(*(x[chosen] for x in self))

    def starts(self) -> np.ndarray:
        size = self.last - self.first + 1
        return np.repeat(self.first - (np.cumsum(size) - size), size) + np.arange(size.sum())

    def shared(self) -> np.ndarray:
        """Whether the minimiser has another block here."""
        _, which, n = np.unique(self.minimiser, return_inverse=True, return_counts=True)
        return n[which] > 1


def _settle(
    tokens: Tokens, runs: _Runs, run_of: np.ndarray, blocks: _Blocks, length: int, digit: int, all_copies: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows in ``blocks``, those to send on (one of each) and those to remove."""
    starts = blocks.where(blocks.shared()).starts()
    left, first = equal_windows(tokens.codes, starts, length, digit)
    # The same place can come twice when a row is repeated entirely; it is no repeat of itself.
    run = run_of[left]
    place = runs.start[run] + left - (np.cumsum(runs.n_tokens) - runs.n_tokens)[run]
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(left) else left
    differs = (place != place[head]) | (runs.key[run] != runs.key[run[head]]) | (runs.copy[run] != runs.copy[run[head]])
    removed = differs
    if all_copies and len(left):
        removed = np.logical_or.reduceat(differs, np.flatnonzero(first))[np.cumsum(first) - 1]
    sent = np.ones(len(tokens.codes), bool)
    sent[left[~first]] = False
    starts = blocks.starts()
    return starts[sent[starts]], np.sort(left[removed])


def _spans(runs: _Runs, run_of: np.ndarray, removed: np.ndarray, length: int, schema: pa.Schema) -> pa.RecordBatch:
    """Removed windows as spans of tokens within their documents."""
    run = run_of[removed]
    breaks = np.ones(len(removed), bool)
    breaks[1:] = (np.diff(removed) > 1) | (np.diff(run) > 0)
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], len(removed)) - 1 if len(first) else first
    run, offset = run[first], np.cumsum(runs.n_tokens) - runs.n_tokens
    start = runs.start[run] + removed[first] - offset[run]
    end = start + removed[last] - removed[first] + length
    nothing = pa.nulls(len(run), pa.binary())
    columns = [pa.array(np.zeros(len(run), np.int64)), nothing, *map(pa.array, (runs.key[run], runs.copy[run], start, end))]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _minimised(tokens: Tokens, starts: np.ndarray, run_of: np.ndarray, length: int, width: int) -> _Blocks:
    """The windows at ``starts`` by their smallest hash of ``width`` tokens."""
    if not len(starts):
        return _Blocks(np.empty(0, np.uint64), starts, starts)
    edge = np.zeros(len(tokens.codes) + 1, np.int32)
    edge[starts] += 1
    edge[starts + length] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    at = (np.cumsum(covered) - 1)[starts]
    hashes = rolling(tokens.hashes[tokens.codes[covered]], width)
    smallest = _smallest(hashes, length - width + 1)[at]
    breaks = np.ones(len(starts), bool)
    # A window that starts with its minimiser is the last one with it, even if an equal one follows.
    breaks[1:] = (np.diff(starts) > 1) | (smallest == hashes[at])[:-1] | (smallest[1:] != smallest[:-1])
    breaks[1:] |= np.diff(run_of[starts]) > 0
    first = np.flatnonzero(breaks)
    return _Blocks(smallest[first], starts[first], starts[np.append(first[1:], len(starts)) - 1])


def _widths(kind: Kind, length: int) -> list[int]:
    """Tokens hashed together for a minimiser, from the usual number up to a whole window."""
    widths = [kind.minimiser]
    while widths[-1] < length:
        widths.append(length - (length - widths[-1]) // 2)
    return widths


def _dealt(
    tokens: Tokens, starts: np.ndarray, run_of: np.ndarray, length: int, kind: Kind, frequent: np.ndarray
) -> Iterator[_Blocks]:
    """The windows at ``starts`` by their first minimiser that is not frequent, one width after the other."""
    for width in _widths(kind, length):
        blocks = _minimised(tokens, starts, run_of, length, width)
        crowded = np.isin(blocks.minimiser, frequent) & (width < length)
        yield blocks.where(~crowded)
        if not crowded.any():
            return
        starts = blocks.where(crowded).starts()


def _by_bucket(minimisers: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that the minimisers name, with their indexes."""
    bucket = (_mix(minimisers) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    heads = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for group in np.split(order, heads[1:]) if len(order) else ():
        yield int(bucket[group[0]]), group


def _pack(
    tokens: Tokens, runs: _Runs, run_of: np.ndarray, sent: np.ndarray, length: int, kind: Kind, n_buckets: int, frequent: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Windows as strings of tokens; strings of a bucket go together."""
    minimisers, start, last = map(np.concatenate, zip(*_dealt(tokens, sent, run_of, length, kind, frequent)))
    end = last + length
    run, offset = run_of[start], np.cumsum(runs.n_tokens) - runs.n_tokens
    places = np.stack([runs.key[run], runs.copy[run], runs.start[run] + start - offset[run], end - start])
    compress = zstandard.ZstdCompressor(1).compress
    for bucket, group in _by_bucket(minimisers, n_buckets):
        body = kind.joint.join([tokens.cut(a, b) for a, b in zip(start[group].tolist(), end[group].tolist())])
        yield bucket, compress(np.int64(len(group)).tobytes() + places[:, group].tobytes() + body)


def _unpack(blobs: list[bytes], kind: Kind) -> tuple[Tokens, _Runs]:
    """The strings of one bucket, ordered by document and place."""
    expand = zstandard.ZstdDecompressor().decompress
    places, bodies = [], []
    for blob in map(expand, blobs):
        n = int(np.frombuffer(blob, np.int64, 1)[0])
        places.append(np.frombuffer(blob, np.int64, 4 * n, 8).reshape(4, n))
        bodies.append(blob[8 + 32 * n :])
    tokens, places = kind.read(kind.joint.join(bodies)), np.concatenate(places, axis=1)
    order = np.lexsort(places[2::-1])
    offset = np.cumsum(places[3]) - places[3]
    counts = places[3][order]
    moved = np.repeat(offset[order] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return tokens._replace(codes=tokens.codes[moved]), _Runs(*places[:, order])


def _whole(starts: np.ndarray, runs: _Runs, run_of: np.ndarray, length: int) -> np.ndarray:
    """The starts whose window ends within its run."""
    return starts[starts + length <= np.cumsum(runs.n_tokens)[run_of[starts]]]


def _read_chunk(batch: pa.RecordBatch, text: list[bytes], kind: Kind, length: int) -> tuple[Tokens, _Runs, np.ndarray, np.ndarray]:
    """The documents of a chunk in their order, with the run of each token and all window starts."""
    keys, copies = batch["key"].to_numpy(), batch["copy"].to_numpy()
    order = np.lexsort((copies, keys))
    texts = [text[i] for i in order]
    counts = np.array([kind.count(t) for t in texts], np.int64)
    runs, run_of = _Runs(keys[order], copies[order], np.zeros(len(order), np.int64), counts), np.repeat(np.arange(len(order)), counts)
    starts = _whole(np.arange(max(0, len(run_of) - length + 1)), runs, run_of, length)
    return kind.read(kind.joint.join(texts)), runs, run_of, starts


def _chunks(batch: pa.RecordBatch, texts: list[bytes]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    chunk = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a), texts[a:b]


def _shared_minimisers(rows: DataFrame, kind: Kind, length: int, n_buckets: int) -> DataFrame:
    """``copy`` of each document with windows whose minimiser stands elsewhere too, and these minimisers."""
    names = "bucket long, minimisers binary, copies binary"
    schema = pa.schema([("bucket", pa.int64()), ("minimisers", pa.binary()), ("copies", pa.binary())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def count_at_hand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _chunks(batch, batch["text"].to_pylist()):
                tokens, runs, run_of, starts = _read_chunk(part, texts, kind, length)
                minimisers, first, _ = _minimised(tokens, starts, run_of, length, kind.minimiser)
                copies = runs.copy[run_of[first]]
                distinct, head, which, n = np.unique(minimisers, return_index=True, return_inverse=True, return_counts=True)
                here = n[which] > 1
                found = [(None, minimisers[here].tobytes(), copies[here].tobytes())] if here.any() else []
                found += [(b, distinct[g].tobytes(), copies[head[g]].tobytes()) for b, g in _by_bucket(distinct, n_buckets)]
                if found:
                    yield table(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; those without one are settled."""
        held, current = [], None
        for batch in batches:
            for bucket, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket is None:
                    yield from answer(*(np.frombuffer(x, t) for x, t in zip(pair, (np.uint64, np.int64))))
                    continue
                if bucket != current:
                    yield from repeated(held)
                    held, current = [], bucket
                held.append(pair)
        yield from repeated(held)

    def repeated(held: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        if held:
            minimisers, copies = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*held), (np.uint64, np.int64)))
            _, which, n = np.unique(minimisers, return_inverse=True, return_counts=True)
            yield from answer(minimisers[n[which] > 1], copies[n[which] > 1])

    def answer(minimisers: np.ndarray, copies: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(copies)
        copies, minimisers = copies[order], minimisers[order]
        heads = np.flatnonzero(np.diff(copies, prepend=copies[:1] - 1))
        if len(heads):
            parts = [m.tobytes() for m in np.split(minimisers, heads[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(copies[heads]), pa.array(parts, pa.binary())], names=["copy", "minimisers"])

    dealt = F.coalesce("bucket", F.xxhash64("minimisers"))
    counted = rows.mapInArrow(count_at_hand, names).repartition(dealt).sortWithinPartitions("bucket")
    found = counted.mapInArrow(count, "copy long, minimisers binary")
    return found.groupBy("copy").agg(F.collect_list("minimisers").alias("minimisers"))


def _frequent_minimisers(rows: DataFrame, kind: Kind, length: int, most: int) -> np.ndarray:
    """Minimisers of every width whose different windows have more than about ``most`` bytes."""
    sample = stage(rows.where(F.pmod("copy", F.lit(SAMPLED)) == 0), "sample")
    frequent = np.empty(0, np.uint64)
    for depth in range(len(_widths(kind, length)) - 1):

        def weigh(batches: Iterator[pa.RecordBatch], depth=depth, frequent=frequent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in _chunks(batch, batch["text"].to_pylist()):
                    tokens, _, run_of, starts = _read_chunk(part, texts, kind, length)
                    for blocks in list(_dealt(tokens, starts, run_of, length, kind, frequent))[depth:]:
                        strings = [tokens.cut(a, b + length) for a, b in zip(blocks.first.tolist(), blocks.last.tolist())]
                        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
                        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
                        columns = [blocks.minimiser.view(np.int64), hashes.view(np.int64), sizes]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["minimiser", "string", "size"])

        # Equal strings count once: they are merged before they travel.
        strings = sample.mapInArrow(weigh, "minimiser long, string long, size long").distinct()
        heavy = strings.groupBy("minimiser").agg(F.sum("size").alias("size")).where(F.col("size") * SAMPLED > most)
        found = [r.minimiser for r in heavy.select("minimiser").collect()]  # bounded by the bytes of the corpus over ``most``
        if not found:
            break
        frequent = np.append(frequent, np.array(found, np.int64).view(np.uint64))
    return frequent


def _repeated_spans(rows: DataFrame, kind: Kind, length: int, all_copies: bool, n_buckets: int, frequent: np.ndarray) -> DataFrame:
    """Spans of tokens to remove (``key, copy, start, end``) for rows with ``text`` and shared ``minimisers``."""
    crowded = rows.sparkSession.sparkContext.broadcast(frequent)
    names = "bucket long, packed binary, key long, copy long, start long, end long"
    schema = pa.schema([(n.split()[0], pa.binary() if "binary" in n else pa.int64()) for n in names.split(", ")])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            for part, texts in _chunks(batch, texts):
                shared = np.frombuffer(b"".join(b"".join(m) for m in part["minimisers"].to_pylist()), np.uint64)
                yield from send_chunk(part, texts, shared)

    def send_chunk(part: pa.RecordBatch, texts: list[bytes], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
        tokens, runs, run_of, starts = _read_chunk(part, texts, kind, length)
        blocks = _minimised(tokens, starts, run_of, length, kind.minimiser)
        blocks = blocks.where(np.isin(blocks.minimiser, shared))
        sent, removed = _settle(tokens, runs, run_of, blocks, length, kind.digit, all_copies)
        if len(removed):
            yield _spans(runs, run_of, removed, length, schema)
        packed = list(_pack(tokens, runs, run_of, sent, length, kind, n_buckets, crowded.value))
        if packed:
            buckets, blobs = zip(*packed)
            nothing = pa.nulls(len(blobs), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(blobs, pa.binary()), *[nothing] * 4], schema=schema)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed rows come sorted by bucket; the others are settled."""
        held, current = [], None
        for batch in batches:
            ready = batch.filter(pa.compute.is_null(batch["packed"]))
            if ready.num_rows:
                yield ready
            packed = batch.filter(pa.compute.is_valid(batch["packed"]))
            for bucket, blob in zip(packed["bucket"].to_pylist(), packed["packed"]):
                if bucket != current:
                    yield from settle_bucket(held)
                    held, current = [], bucket
                held.append(blob.as_py())
        yield from settle_bucket(held)

    def settle_bucket(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
        if blobs:
            tokens, runs = _unpack(blobs, kind)
            run_of = np.repeat(np.arange(len(runs.key)), runs.n_tokens)
            starts = _whole(np.arange(len(run_of) - length + 1), runs, run_of, length)
            blocks = _minimised(tokens, starts, run_of, length, kind.minimiser)
            _, removed = _settle(tokens, runs, run_of, blocks, length, kind.digit, all_copies)
            if len(removed):
                yield _spans(runs, run_of, removed, length, schema)

    dealt = F.when(F.col("packed").isNull(), F.xxhash64("key", "start")).otherwise(F.col("bucket"))
    met = rows.mapInArrow(send, names).repartition(dealt).sortWithinPartitions("bucket")
    return met.mapInArrow(receive, names).select("key", "copy", "start", "end")


def remove_repeats(docs: DataFrame, key: str, text: str, kind: Kind, length: int, all_copies: bool) -> DataFrame:
    """Remove tokens in windows that also stand elsewhere; see the operators for what is returned.

    With ``all_copies`` every such window goes, else each but the first by key and
    place.
    """
    added = ["kept", "n_tokens", "n_removed", "n_spans"]
    value = F.coalesce(F.col(text), F.lit("")).cast("binary")
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(whole.alias("doc"), order.alias("key"), F.xxhash64(order, value).alias("copy"))
    inner = F.col(f"doc.`{text}`").cast("binary").alias("text")
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = n_bytes // BUCKET_BYTES + 1

    texts = docs.select(order.alias("key"), F.xxhash64(order, value).alias("copy"), value.alias("text"))
    # The second bound keeps the frequent minimisers of a very large corpus to a few million.
    frequent = _frequent_minimisers(texts, kind, length, max(BUCKET_BYTES // 4, n_bytes // 1_000_000))
    shared = _shared_minimisers(texts, kind, length, n_buckets)
    # Both joins read the documents dealt by ``copy``; Spark deals them once.
    concerned = rows.join(shared, "copy").select("doc", "key", "copy", inner, "minimisers")
    spans = _repeated_spans(concerned, kind, length, all_copies, n_buckets, frequent)
    by_doc = spans.groupBy("copy").agg(F.collect_list(F.struct("key", "start", "end")).alias("spans"))
    own = F.filter("spans", lambda s: s["key"] == F.col("key"))
    joined = rows.join(by_doc, "copy", "left").select("doc", inner, own["start"].alias("start"), own["end"].alias("end"))
    schema = joined.select("doc", F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(n) for n in added[1:])).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, starts, ends in zip(batch["text"], batch["start"], batch["end"]):
                tokens = kind.read(value.as_py() or b"")
                edge = np.zeros(len(tokens.codes) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(edge, starts.values.to_numpy(), 1)
                    np.add.at(edge, ends.values.to_numpy(), -1)
                gone = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
                turns = np.flatnonzero(gone[1:] != gone[:-1])
                bounds = [0, *turns.tolist(), len(tokens.codes)]
                parts = [tokens.cut(a, b) for a, b in zip(bounds[::2], bounds[1::2]) if b > a]
                kept.append(kind.joint.join(parts))
                counts.append((len(tokens.codes), int(gone.sum()), len(turns) // 2))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            columns = [pa.array(kept, pa.binary()), *map(pa.array, numbers.T.copy())]
            yield pa.RecordBatch.from_arrays([batch["doc"], *columns], names=["doc", *added])

    return joined.mapInArrow(cut, schema)
