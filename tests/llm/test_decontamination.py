"""Benchmark passages in documents against brute force."""

from __future__ import annotations

import random
import re

from lodgelink.llm import decontamination
from lodgelink.llm.decontamination import find_contamination


def _words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_matches_brute_force(spark, monkeypatch):
    """Made up for the test: few different words, items shorter than a window, nulls, very long texts, one block per few items."""
    rng = random.Random(4)
    some = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(["The", "a", "É1", "b2", "zz", "no", "on"], k=n))
    items = [(i, some(rng.choice([3, 6, 12]))) for i in range(30)] + [(30, None), (31, ""), (None, some(7)), (5, some(6))]
    rows = [(i % 50, some(rng.randint(0, 40)) + " x " + (rng.choice(items)[1] or "").upper()) for i in range(120)]
    rows += [(None, None), (200, "..."), (201, some(30_000))]
    docs = spark.createDataFrame([(*r, "y") for r in rows], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - 5)) if words else ():
            windows.setdefault(tuple(words[at : at + 6]), set()).add("null" if item is None else str(item))
    expected = []
    for key, text in rows:
        words, hit, found = _words(text), set(), set()
        for at in range(len(words)):
            for size in range(1, 7):
                window = tuple(words[at : at + size])
                if len(window) == size and window in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[window]
        expected.append((str(key), len(words), len(hit), sorted(found)))
    for block in (decontamination.BLOCK_BYTES, 300):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        result = find_contamination(docs, table, length=6).collect()
        assert sorted((str(r.doc.doc_id), r.n_words, r.n_hit, r["items"]) for r in result) == sorted(expected)
        assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in result)


def test_many_texts_under_one_id_are_searched_in_several_blocks(spark, monkeypatch):
    """Made up for the test: all items have a null id, and each stands three times."""
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(60)]
    items = spark.createDataFrame([(None, t) for t in texts * 3], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(texts)], "doc_id long, text string")
    sizes, build = [], decontamination.WindowIndex.__init__

    def weighed(self, rows, length):
        sizes.append(sum(len(text) for _, text in rows))
        build(self, rows, length)

    monkeypatch.setattr(decontamination.WindowIndex, "__init__", weighed)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)
    found = find_contamination(docs, items).collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(20, ["null"])] * 60
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) < 2 * 2_000


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, items).collect()] == [0]
    assert find_contamination(docs.limit(0), items).count() == 0
