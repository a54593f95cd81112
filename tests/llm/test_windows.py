"""Removal of repeated words and bytes against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from lodgelink.llm import windows
from lodgelink.llm.repeated_bytes import remove_repeated_bytes
from lodgelink.llm.repeated_passages import remove_repeated_passages


def _corpus(seed):
    """Made up for the test: few different words, shared passages, copies, nulls, one long text."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "ccc", "é", "日本", "word", "x" * 30] + [f"w{i}" for i in range(200)]
    some = lambda n: rng.choice([" ", "\n", "  ", "  "]).join(rng.choices(vocabulary, k=n))
    shared = [some(n) for n in (6, 9, 30)]
    rows = [(i, " ".join([some(rng.randint(0, 20)), rng.choice(shared), some(rng.randint(0, 9)), rng.choice(shared)])) for i in range(60)]
    rows += [(i, rows[i - 100][1]) for i in range(100, 130)]
    return rows + [(200, None), (201, ""), (202, "same " * 3000), (203, "tail"), (None, shared[2])]


def _brute(rows, tokens, length, all_copies, joint):
    order = sorted(range(len(rows)), key=lambda i: -1 if rows[i][0] is None else rows[i][0])
    places = defaultdict(list)
    for i in order:
        row = tokens(rows[i][1])
        for at in range(len(row) - length + 1):
            places[tuple(row[at : at + length])].append((i, at))
    gone = defaultdict(set)
    for found in places.values():
        for i, at in found[(0 if all_copies and len(found) > 1 else 1) :]:
            gone[i] |= set(range(at, at + length))
    for i, (key, text) in enumerate(rows):
        row = tokens(text)
        spans = sum(1 for p in gone[i] if p - 1 not in gone[i])
        yield str(key), joint.join(t for p, t in enumerate(row) if p not in gone[i]), len(row), len(gone[i]), spans


def _found(frame):
    return sorted((str(r.doc.doc_id), bytes(r.kept), r.n_tokens, r.n_removed, r.n_spans) for r in frame.collect())


@pytest.fixture(params=[None, 700])
def sizes(request, monkeypatch):
    """Once as it is, once with so small chunks and buckets that most repeats meet after the shuffle."""
    if request.param:
        monkeypatch.setattr(windows, "SAMPLED", 1)
        monkeypatch.setattr(windows, "CHUNK_BYTES", request.param)
        monkeypatch.setattr(windows, "BUCKET_BYTES", request.param)


def test_words(spark, sizes):
    rows = _corpus(1)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int").repartition(5)
    words = lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert _found(remove_repeated_passages(docs, length=8)) == sorted(_brute(rows, words, 8, False, b" "))


def test_bytes(spark, sizes):
    rows = _corpus(2)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, copy int").repartition(5)
    split = lambda t: [bytes([b]) for b in (t or "").encode()]
    assert _found(remove_repeated_bytes(docs, length=40)) == sorted(_brute(rows, split, 40, True, b""))


@pytest.mark.parametrize("line", [9, 19])
def test_a_common_line_does_not_fill_one_bucket(spark, monkeypatch, line):
    """Made up for the test: one line in every text, with other words around it; each text stands twice."""
    rng = random.Random(line)
    some = lambda n: " ".join(f"w{rng.random()}" for _ in range(n))
    common = some(line)
    texts = [f"{some(25)} {common} {some(25)}" for _ in range(600)]
    rows = list(enumerate(texts + texts))
    unpack = windows._unpack

    def small(blobs, kind):
        tokens, found = unpack(blobs, kind)
        assert len(set(found.key.tolist())) < 300, "a quarter of the texts in one bucket"
        return tokens, found

    monkeypatch.setattr(windows, "_unpack", small)
    monkeypatch.setattr(windows, "SAMPLED", 1)
    monkeypatch.setattr(windows, "BUCKET_BYTES", 20_000)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {r.doc.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert found == {i: 0 if i < 600 else 50 + line for i, _ in rows}


def test_rows_repeated_entirely_do_not_remove_each_other(spark):
    text = " ".join(f"n{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    for found in (remove_repeated_passages(docs), remove_repeated_bytes(docs)):
        assert [(bytes(r.kept), r.n_removed) for r in found.collect()] == [(text.encode(), 0)] * 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == remove_repeated_bytes(docs).count() == 0


def test_colliding_hashes_are_noticed():
    codes = np.array([1, 2, 3, 9, 1, 2, 4])
    assert windows._equal(codes, np.array([4]), np.array([0]), 2)
    assert not windows._equal(codes, np.array([4]), np.array([0]), 3)
    assert not windows._equal(codes, np.array([4, 5]), np.array([0, 1]), 2)
