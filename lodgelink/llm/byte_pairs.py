"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split by the vocabulary's pattern and each piece is encoded on its
own. Merging pairs in rank order takes quadratic time on a long piece; here the
vocabulary's automaton (bytes stand as Latin-1 characters) gives the longest
match at a byte, and the encoding steps back to a shorter token, or to an earlier
byte, when a token cannot stand beside its neighbour. Two tokens can be
neighbours when merging their joined bytes gives back exactly these two; a
sequence in which all neighbours can is the one that merging the whole piece
gives. A byte position whose tokens are used up is never entered again, so the
time is linear in the piece's length.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that a worker remembers of pieces and of neighbours before it starts afresh.
MEMORY = 400_000

#: Longer pieces are encoded each time instead of being remembered.
LONGEST_REMEMBERED = 64


class BytePairEncoder:
    """Encodes and decodes by the ranks of one vocabulary file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self._longest = int(self.lengths.max())
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._neighbours: dict[int, bool] = {}
        self._pieces = _Pieces(self)
        self._split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self._pieces
        if len(pieces) > MEMORY:
            pieces.clear()
        return b"".join([pieces[piece] for piece in self._split(text)])

    def forget(self) -> None:
        """Give back what encoding has remembered; the vocabulary stays."""
        self._pieces.clear()
        self._neighbours.clear()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, end = piece.decode("latin-1"), len(piece)
        left: dict[int, int] = {}  # by byte position: the longest token length not yet tried there
        path: list[int] = []
        at = 0
        while at < end:
            length = left.get(at)
            if length is None:
                length = self._automaton.longest_prefix(letters[at : at + self._longest])
            while length:
                token = self.ranks.get(piece[at : at + length])
                length -= 1
                if token is not None and left.get(at + length + 1) != 0 and (not path or self._adjacent(path[-1], token)):
                    left[at] = length
                    path.append(token)
                    at += length + 1
                    break
            else:
                left[at] = 0
                at -= len(self.tokens[path.pop()])
        return path

    def _adjacent(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) > MEMORY:
                self._neighbours.clear()
            known = self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self._neighbours[pair] = known
        return known

    def _merge(self, data: bytes) -> list[int]:
        """Rank-order merging of a few bytes, which defines the encoding."""
        ranks, none = self.ranks, len(self.lengths)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]


class _Pieces(dict):
    """Remembers the packed ids of pieces."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        packed = b"".join(map(self._encoder.packed.__getitem__, self._encoder.encode_piece(data)))
        if len(data) <= LONGEST_REMEMBERED:
            self[piece] = packed
        return packed


@functools.lru_cache(maxsize=2)
def encoder_for(rank_file: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker."""
    return BytePairEncoder(rank_file)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The bytes of a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and add three columns.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers,
    ``n_tokens`` their number and ``decoded_sha256`` the digest of the decoded
    bytes, which equals the digest of the text. A null text counts as empty: no
    ids. Other columns, names and row order are kept; columns of these three
    names are replaced. Special tokens in a text are ordinary text.
    """
    added = ("token_ids", "n_tokens", "decoded_sha256")
    rows = docs.drop(*added)
    if text in added:
        raise ValueError(f"the text column cannot be named {text}")
    schema = rows.withColumns(
        {"token_ids": F.lit(b""), "n_tokens": F.lit(0).cast("long"), "decoded_sha256": F.lit("")}
    ).schema
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file)  # a vocabulary has a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch[text]]
            columns = [
                pa.array(ids, pa.binary()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])
        encoder.forget()  # the worker stays for later tasks, which need the memory

    return rows.mapInArrow(run, schema)
