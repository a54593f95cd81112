"""Removal of word passages that the corpus already has."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelink.llm import windows


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Remove each word in a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller key, or before in the same document.
    Words are runs of characters other than space and the controls 9 to 13, and are
    compared unchanged. Returns ``doc`` (the row as a struct), ``kept`` (the words
    left, joined by a space, as UTF-8 bytes), ``n_tokens``, ``n_removed`` and
    ``n_spans``. Null and empty texts have no words; null keys come before all
    others. Rows that repeat both key and text are one document and get the same
    result.
    """
    return windows.remove_repeats(docs, key, text, windows.WORDS, length, all_copies=False)
