"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section alone gives other tokens than the document has, because a
token can reach over a section's end. Here the joined sections are encoded once,
every token's span is laid over the spans of the sections, and a token that
crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.byte_pairs import encoder_for

RULES = ("first", "most")


def lines(text: Column) -> Column:
    """A text's lines as sections, each with its line end; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def section_counts(ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section, for token ids, byte lengths by id and sections' sizes in bytes."""
    ends = np.cumsum(sizes)
    token_ends = np.cumsum(lengths[ids])
    first = np.searchsorted(ends, token_ends - lengths[ids], side="right")
    if rule == "most":
        last = np.searchsorted(ends, token_ends, side="left")
        for i in np.flatnonzero(last > first):
            start, end = token_ends[i] - lengths[ids[i]], token_ends[i]
            span = np.arange(first[i], last[i] + 1)
            shared = np.minimum(ends[span], end) - np.maximum(ends[span] - sizes[span], start)
            first[i] = span[np.argmax(shared)]
    return np.bincount(first, minlength=len(sizes))


def count_section_tokens(
    docs: DataFrame, rank_file: bytes, keys: list[str], sections: Column, rule: str = "first"
) -> DataFrame:
    """One row per section: ``keys``, ``section`` (from 0), ``n_bytes``, ``n_tokens``.

    ``sections`` is an array of strings that make up the document in order, such
    as its fields, turns or ``lines``. Rule ``first`` gives a token to the section
    that holds its first byte; ``most`` to the one that holds most of its bytes,
    the earlier one on a tie. The counts of a document add up to its token count.
    A null section is an empty one; a null or empty array gives no row. Repeated
    rows are counted each on their own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    rows = docs.select(*keys, sections.cast("array<string>").alias("_sections"))
    schema = rows.select(
        *keys, F.lit(0).alias("section"), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")
    ).schema
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file)  # a vocabulary has a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            row, section, n_bytes, n_tokens = [], [], [], []
            for i, parts in enumerate(batch["_sections"]):
                texts = [part or "" for part in parts.as_py() or ()]
                if texts:
                    sizes = np.array([len(t.encode()) for t in texts], np.int64)
                    ids = np.frombuffer(encoder.encode("".join(texts)), "<u4")
                    row.append(np.full(len(texts), i))
                    section.append(np.arange(len(texts), dtype=np.int32))
                    n_bytes.append(sizes)
                    n_tokens.append(section_counts(ids, encoder.lengths, sizes, rule))
            if row:
                kept = batch.select(keys).take(pa.array(np.concatenate(row)))
                counts = [pa.array(np.concatenate(x)) for x in (section, n_bytes, n_tokens)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *counts], names=schema.names)
        encoder.forget()

    return rows.mapInArrow(run, schema)
