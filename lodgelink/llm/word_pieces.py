"""Token ids of whole texts by a tokenizer file whose tokens never cross white space.

Corpora repeat their words, so each worker asks the tokenizer for a distinct word once
and puts the ids of a text together from those of its words.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of the words that a worker remembers before it starts afresh.
MEMORY = 8_000_000


class WordEncoder:
    """Encodes by one tokenizer file, with the strings of its special tokens read as the library reads them."""

    def __init__(self, tokenizer_file: str, width: int = 4):
        """``width`` is the number of bytes of an id."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        self._tokenizer = Tokenizer.from_str(tokenizer_file)
        self._kind = {2: "H", 4: "I"}[width]
        self._ids: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned integers."""
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self._ids))
        if new:
            if self._held > MEMORY:
                self._ids, self._held, new = {}, 0, list(set(words))
            found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self._ids.update((word, array(self._kind, of.ids).tobytes()) for word, of in zip(new, found))
            self._held += sum(map(len, new))
        return b"".join(map(self._ids.__getitem__, words))


@functools.lru_cache(maxsize=2)
def encoder_for(tokenizer_file: str, width: int = 4) -> WordEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return WordEncoder(tokenizer_file, width)


def id_width(tokenizer_file: str) -> int:
    """The bytes that hold every id of a tokenizer file: 2 or 4."""
    ids = Tokenizer.from_str(tokenizer_file).get_vocab(with_added_tokens=True).values()
    return 2 if max(ids, default=0) < 1 << 16 else 4


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_words(docs: DataFrame, tokenizer_file: str, end: int, key: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """``key`` and ``token_ids`` of every whole text, closed by the id ``end``.

    The ids are little-endian unsigned integers of ``width`` bytes. A null or empty text has the
    end alone. Every row is encoded on its own, repeated rows too.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)  # a vocabulary has a fixed size
    close = end.to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value, width)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py() or "") + close for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], ids], names=["key", "token_ids"])

    return rows.mapInArrow(run, rows.select("key", F.lit(b"").alias("token_ids")).schema)
