"""Byte-pair encoding against the tiktoken library, and section counts against whole encodings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from lodgelink.llm import byte_pairs, token_counts
from pyspark.sql import functions as F

RANKS = byte_pairs.read_ranks()
ENCODER = byte_pairs.encoder_for(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ENCODER.ranks, special_tokens={})

#: Made up for the test: nulls, empty and very long texts, other scripts, text that looks like a special token.
ROWS = [(1, None), (2, ""), (3, "a" * 40_000), (3, "Hello  world's\n\n end"), (None, "日本語 🎉<|endoftext|>\x00"), (5, "ab " * 30_000)]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aetihn s'.\n", max_size=200))
def test_equals_the_library(text):
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


def test_table_round_trip(spark):
    docs = spark.createDataFrame([(*r, 7) for r in ROWS], "doc_id long, text string, n_tokens int")
    found = byte_pairs.encode_texts(docs, RANKS).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == LIBRARY.encode_ordinary(row.text or "")
        assert row.n_tokens * 4 == len(row.token_ids)
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).count() == 0


def test_section_counts_add_up_to_the_document(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    for rule in token_counts.RULES:
        found = token_counts.count_section_tokens(docs, RANKS, ["doc_id"], token_counts.lines(F.col("text")), rule)
        assert found.agg(F.sum("n_tokens")).first()[0] == sum(len(LIBRARY.encode_ordinary(t or "")) for _, t in ROWS)
        assert found.agg(F.sum("n_bytes")).first()[0] == sum(len((t or "").encode()) for _, t in ROWS)
        assert found.where("doc_id = 2").collect()[0].asDict() == {"doc_id": 2, "section": 0, "n_bytes": 0, "n_tokens": 0}


@pytest.mark.parametrize(("rule", "expected"), [("first", [1, 0, 0]), ("most", [0, 0, 1])])
def test_crossing_token_follows_the_rule(spark, rule, expected):
    word = " national"  # one token
    assert len(LIBRARY.encode_ordinary(word)) == 1
    docs = spark.createDataFrame([(1, [word[:2], None, word[2:]]), (2, None), (3, [])], "id long, parts array<string>")
    found = token_counts.count_section_tokens(docs, RANKS, ["id"], F.col("parts"), rule)
    assert [r.n_tokens for r in found.orderBy("section").collect()] == expected


def test_unknown_rule(spark):
    with pytest.raises(ValueError):
        token_counts.count_section_tokens(spark.range(1), RANKS, ["id"], F.array(F.lit("a")), "last")
