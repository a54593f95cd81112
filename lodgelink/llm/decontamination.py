"""Finding passages of benchmark items in documents.

A window of an item occurs in a document only if all its words do. Each window is
therefore looked for at its rarest word alone, by the corpus's own word counts;
where that word stands, the window's length and the word's place in it bound the
passage, and the passage is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Benchmark text that is searched for in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowIndex:
    """Windows of items by their rarest word."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.codes: dict[bytes, int] = {}
        self._windows: dict[bytes, set[str]] = {}
        for item, text in items:
            codes = np.array([self.codes.setdefault(w, len(self.codes)) for w in words_of(text)], np.int32)
            for start in range(max(1, len(codes) - length + 1) if len(codes) else 0):
                self._windows.setdefault(codes[start : start + length].tobytes(), set()).add(item)

    def code(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; -1 for a word that no item has."""
        return np.fromiter((self.codes.get(w, -1) for w in words), np.int32, len(words))

    def order_by(self, counts: np.ndarray) -> None:
        """Choose each window's anchor: its rarest word by ``counts``."""
        self._places: dict[int, set[tuple[int, int]]] = {}
        for window in self._windows:
            codes = np.frombuffer(window, np.int32)
            at = int(np.argmin(counts[codes]))
            self._places.setdefault(int(codes[at]), set()).add((at, len(codes)))
        self._anchor = np.zeros(len(self.codes) + 1, bool)
        self._anchor[list(self._places)] = True

    def find(self, codes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window in a document."""
        for at in np.flatnonzero(self._anchor[codes]).tolist():
            for before, length in self._places[int(codes[at])]:
                start = at - before
                if start >= 0 and start + length <= len(codes):
                    items = self._windows.get(codes[start : start + length].tobytes())
                    if items:
                        yield start, start + length, items


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _word_counts(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """How often the whole corpus has each word of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.codes) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(index.code(words_of(text.as_py())) + 1, minlength=len(total))
        there = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[1:][there])], names=["code", "n"])

    partial = docs.mapInArrow(count, "code long, n long")
    counts = np.zeros(len(index.codes), np.int64)
    for code, n in partial.groupBy("code").agg(F.sum("n")).collect():  # at most one row for each word of the block
        counts[code] = n
    return counts


def find_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", length: int = 10
) -> DataFrame:
    """``doc`` (the row as a struct), ``n_words``, ``n_hit``, ``spans`` and ``items``.

    A window is ``length`` consecutive words of an item; an item with fewer words is
    one window. ``spans`` are the places of windows in the document, merged, as
    numbers of words; ``n_hit`` is the number of words in them, ``items`` the items
    they come from as strings. Null and empty texts have no words and no windows.
    Every row is judged on its own, repeated rows too; a null item id reads as
    "null".
    """
    names = ["doc", "text", "n_words", "n_hit", "spans", "items"]
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    none = F.array().cast("array<struct<start:long,end:long>>")
    zero = F.lit(0).cast("long")
    found = docs.select(
        whole, F.col(text).alias("text"), zero.alias("n_words"), zero.alias("n_hit"), none.alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    item_id = F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item")
    single = items.select(item_id, F.col(item_text).alias("text")).distinct()
    n_blocks = (single.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    # By id and text, so that many texts under one id fall into different blocks.
    dealt = single.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)))
    for block in range(n_blocks):
        index = WindowIndex([tuple(r) for r in dealt.where(F.col("block") == block).select("item", "text").collect()], length)
        index.order_by(_word_counts(docs.select(F.col(text).alias("text")), index))
        shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by BLOCK_BYTES

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = []
                for value, before, seen in zip(batch["text"], batch["spans"], batch["items"]):
                    codes = index.code(words_of(value.as_py()))
                    spans, ids = [(s["start"], s["end"]) for s in before.as_py()], set(seen.as_py())
                    for start, end, items in index.find(codes):
                        spans.append((start, end))
                        ids |= items
                    spans = _merge(spans)
                    rows.append((len(codes), sum(e - s for s, e in spans), [{"start": s, "end": e} for s, e in spans], sorted(ids)))
                columns = zip(*rows) if rows else ([],) * 4
                kinds = [batch.schema.field(n).type for n in names[2:]]
                added = [pa.array(list(c), k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch["doc"], batch["text"], *added], names=names)

        found = (stage(found, "marked") if block else found).mapInArrow(mark, found.schema)
    return found.drop("text")
