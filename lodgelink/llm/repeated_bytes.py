"""Removal of byte strings that stand more than once in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelink.llm import windows


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts anywhere else.

    All copies go, the first one too. The suffixes of the texts are ordered only as
    deep as ``length`` bytes; groups that are still equal there are the repeats.
    Returns ``doc`` (the row as a struct), ``kept`` (the bytes left), ``n_tokens``,
    ``n_removed`` and ``n_spans`` (removed runs). A cut can fall inside a character.
    Null counts as empty; matches never cross documents. Rows that repeat both key
    and text are one document and get the same result.
    """
    return windows.remove_repeats(docs, key, text, windows.BYTES, length, all_copies=True)
