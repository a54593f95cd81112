"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random

from lodgelink.llm import near_duplicates
from lodgelink.llm.near_duplicates import find_near_duplicates
from lodgelink.operators.graph import connected_components


def _shingles(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = lowered.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    sets, parent = [_shingles(t) for _, t in rows], {k: k for k, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = root(rows[i][0]), root(rows[j][0])
                parent[max(x, y)] = min(x, y)
    return sorted((k, len(s), root(k)) for (k, _), s in zip(rows, sets))


def _corpus(seed):
    """Made up for the test: groups of edited copies with chains, a passage that most texts share, short and odd texts."""
    rng = random.Random(seed)
    some = lambda n: rng.choices([f"W{i}" for i in range(3000)], k=n)
    common, rows = some(40), []
    for _ in range(12):
        text = some(rng.randint(20, 200)) + common
        for _ in range(rng.choice([1, 2, 5, 30])):
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = f"n{rng.random()}"
            rows.append(" ".join(text))
    rows += [None, "", "  ", "a b", "A  B", "a b c", "one", "x " * 30_000, "x " * 29_000]
    keys = rng.sample(range(10_000), len(rows))
    return list(zip(keys, rows))


def test_matches_brute_force(spark):
    for seed in (1, 2):
        rows = _corpus(seed)
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component int")
        found = find_near_duplicates(docs).collect()
        assert sorted((r.id, r.n_shingles, r.component) for r in found) == _brute(rows)
        assert all(r.kept == (r.id == r.component) for r in found)


def test_large_group_on_both_sides_of_the_threshold(spark):
    """Made up for the test: copies of one text, each with its own edits, so that some are linked and others just miss."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for key in range(300):
        text = list(base)
        for at in rng.sample(range(120), rng.choice([2, 3, 4])):
            text[at] = f"n{rng.random()}"
        rows.append((key, " ".join(text)))
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _brute(rows)
    assert 1 < len({c for _, _, c in expected}) < 300
    assert sorted((r.id, r.n_shingles, r.component) for r in found) == expected


def test_null_keys_repeated_keys_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (9, "other")], "doc_id long, text string")
    found = sorted((str(r.id), str(r.component), r.kept) for r in find_near_duplicates(docs).collect())
    assert found == [("4", "4", True)] * 2 + [("9", "4", False)] * 2 + [("None", "None", True)]
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_links_of_a_large_group_stay_fewer_than_its_members(spark, monkeypatch):
    """Made up for the test: near copies of one text with far more links between them than are needed to connect them."""
    rng = random.Random(4)
    base, rows, links = [f"w{i}" for i in range(120)], [], []
    for key in range(400):
        text = list(base)
        for at in rng.sample(range(120), rng.choice([2, 3])):
            text[at] = f"n{rng.random()}"
        rows.append((key, " ".join(text)))

    def counted(edges, *ends):
        links.append(edges.count())
        return connected_components(edges, *ends)

    monkeypatch.setattr(near_duplicates, "connected_components", counted)
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.n_shingles, r.component) for r in found) == _brute(rows)
    assert max(links) < len(rows)
