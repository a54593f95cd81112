"""Exact deduplication: planted copies, odd rows, and the index's lookups."""

from __future__ import annotations

import hashlib

import numpy as np
from lodgelink.llm import exact_dedup
from lodgelink.llm.exact_dedup import PerfectHash

#: Made up for the test: copies that differ in ASCII case, one that differs in other letters' case, nulls, a repeated row.
ROWS = [
    (1, "Same text"), (2, "same TEXT"), (9, "same text"), (3, "Élan"), (4, "élan"),
    (5, None), (6, ""), (7, "alone"), (7, "alone"), (None, "no key"), (8, "x" * 300_000), (10, "X" * 300_000),
]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, digest string")


def test_repeats_match_brute_force(spark):
    lowered = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    groups: dict[str, list] = {}
    for key, text in ROWS:
        groups.setdefault(lowered(text), []).append(key)
    expected = sorted(
        (str(key), str(max((k for k in groups[lowered(text)] if k is not None), default=None)), len(groups[lowered(text)]),
         hashlib.sha256(lowered(text).encode()).digest())
        for key, text in ROWS
    )
    found = exact_dedup.find_repeats(_docs(spark)).collect()
    assert sorted((str(r.row_key), str(r.keep_key), r.n_seen, bytes(r.digest)) for r in found) == expected
    assert all(r.kept == (r.row_key == r.keep_key) for r in found)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    kept = exact_dedup.drop_repeats(_docs(spark).withColumnRenamed("digest", "n_seen"))
    assert kept.columns == ["doc_id", "text", "n_seen"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["9", "3", "4", "6", "7", "None", "10"])


def test_history_removes_known_texts_and_new_ones_are_grouped_apart(spark):
    old = _docs(spark, [(100, "same text"), (101, "older")])
    history = exact_dedup.index_digests(
        old.select(old.doc_id.alias("row_key"), exact_dedup.text_digest(old.text).alias("digest"))
    )
    found = {r.row_key: (r.keep_key, r.kept) for r in exact_dedup.find_repeats(_docs(spark, ROWS[:5]), history).collect()}
    assert found == {1: (100, False), 2: (100, False), 9: (100, False), 3: (3, True), 4: (4, True)}


def test_hot_text_is_looked_up_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOOKUP_ROWS", 50)
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 40)
    found = exact_dedup.find_repeats(_docs(spark, [(i, "hot" if i % 3 else f"t{i}") for i in range(600)])).collect()
    assert len(found) == 600
    assert {r.keep_key for r in found if r.row_key % 3} == {599}
    assert sum(r.kept for r in found) == 201


def test_empty_table(spark):
    assert exact_dedup.find_repeats(_docs(spark, [])).count() == 0
    assert exact_dedup.drop_repeats(_docs(spark, [])).count() == 0


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(3).integers(0, 2**63, (5000, 4), np.uint64)
    assert sorted(PerfectHash(words).slots(words)) == list(range(5000))
    assert len(PerfectHash(words[:0]).slots(words)) == 5000
