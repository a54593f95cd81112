"""Every column of the corpus jobs against plain Python over a small corpus."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from lodgelink.llm import byte_pairs, jobs
from tokenizers import Tokenizer

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEARCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up for the test: copies, near copies, shared passages, benchmark passages, odd and empty texts."""
    rng = random.Random(5)
    some = lambda n: rng.choices([f"Wort{i}" if i % 5 else f"é{i}," for i in range(400)], k=n)
    items = [(i, " ".join(some(n))) for i, n in enumerate([30, 12, 10, 4, 1])] + [(5, None), (6, "...")]
    passage, long_passage = " ".join(some(25)), " ".join(some(90))
    texts = [None, "", " \n ", "a", "A", "x " * 900, "Ω" * 500, "Ω" * 500 + "b"]
    for i in range(40):
        text = " ".join(some(rng.randint(1, 120)))
        texts += [text, text.upper(), text + " end"][: 1 + i % 3]
        if i % 4 == 0:
            texts.append(f"{text}\n{passage}\n\n{text[:50]}")
        if i % 5 == 0:
            texts.append(f"{text[:80]} {long_passage} {i}")
        if i % 6 == 0:
            texts.append(f"{text} {items[i % 5][1]} it's 12345\r\n")
    keys = rng.sample(range(100_000), len(texts))
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(sorted(zip(keys, texts))), dict(items)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _covered(tokens, length, repeated):
    """Which tokens a window that ``repeated`` names covers."""
    hit = np.zeros(len(tokens), bool)
    for at in range(len(tokens) - length + 1):
        if repeated(at):
            hit[at : at + length] = True
    return hit


def test_contaminated_documents(spark, corpus):
    folder, docs, items = corpus
    windows = {}
    for item, text in items.items():
        words = ITEM_WORD.findall(_lower(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    expected = []
    for key, text in docs.items():
        words, hit, found = ITEM_WORD.findall(_lower(text)), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= of
        expected.append((key, len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit)))
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert _rows(jobs.contaminated_documents(spark, folder), *names) == expected


def test_exact_duplicates(spark, corpus):
    folder, docs, _ = corpus
    groups = {}
    for key, text in docs.items():
        groups.setdefault(_lower(text), []).append(key)
    expected = sorted((k, max(g), len(g), k == max(g), _sha(text)) for text, g in groups.items() for k in g)
    assert _rows(jobs.exact_duplicates(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def _tiktoken():
    ranks = byte_pairs.encoder_for(byte_pairs.read_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encode_documents(spark, corpus):
    folder, docs, _ = corpus
    library = _tiktoken()
    ids = {k: np.array(library.encode_ordinary(t or ""), "<u4") for k, t in docs.items()}
    expected = [(k, len(i), _sha(i.tobytes()), _sha(docs[k] or "")) for k, i in ids.items()]
    assert _rows(jobs.encode_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_line_token_counts(spark, corpus):
    """A token belongs to the line that holds its first byte."""
    folder, docs, _ = corpus
    library, expected = _tiktoken(), []
    for key, text in docs.items():
        lines = [line.encode() for line in re.split(r"(?<=\n)", text or "")]
        line_of = [i for i, line in enumerate(lines) for _ in line]
        counts, at = Counter(), 0
        for token in library.encode_ordinary(text or ""):
            counts[line_of[at]] += 1
            at += len(library.decode_single_token_bytes(token))
        expected += [(key, i, len(line), counts[i]) for i, line in enumerate(lines)]
    assert _rows(jobs.line_token_counts(spark, folder), "doc_id", "section", "n_bytes", "n_tokens") == expected


def test_shard_documents(spark, corpus):
    folder, docs, _ = corpus
    rows = jobs.shard_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (k, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in docs.items()
    ]
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    shards = {s: [r for r in rows if r.shard == s] for s in {r.shard for r in rows}}
    share, largest = sum(r.size for r in rows) / 24, max(r.size for r in rows)
    assert set(shards) <= set(range(24))
    assert all(abs(sum(r.size for r in of) - share) <= largest + 0.01 * share for of in shards.values())
    assert all(sorted(r.slot for r in of) == list(range(len(of))) for of in shards.values())


def test_repeated_passages_removed(spark, corpus):
    folder, docs, _ = corpus
    seen, expected = set(), []
    for key, text in docs.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 20]) for i in range(len(words) - 19)]
        repeated = []
        for window in windows:
            repeated.append(window in seen)
            seen.add(window)
        hit = _covered(words, 20, repeated.__getitem__)
        expected.append((key, len(words), int(hit.sum()), _sha(" ".join(w for w, h in zip(words, hit) if not h))))
    assert _rows(jobs.repeated_passages_removed(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected
    assert any(r[2] for r in expected)


def test_repeated_bytes_removed(spark, corpus):
    folder, docs, _ = corpus
    data = {k: (t or "").encode() for k, t in docs.items()}
    counts = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    expected = []
    for key, d in data.items():
        hit = _covered(d, 400, lambda at: counts[d[at : at + 400]] > 1)
        runs = int((np.diff(hit.astype(int), prepend=0) == 1).sum())
        expected.append((key, len(d), int(hit.sum()), runs, _sha(bytes(b for b, h in zip(d, hit) if not h))))
    assert _rows(jobs.repeated_bytes_removed(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert any(r[3] for r in expected)


def test_near_duplicate_documents(spark, corpus):
    folder, docs, _ = corpus
    sets = {}
    for key, text in docs.items():
        words = WORD.findall(_lower(text))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {k: k for k in docs}
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    expected = [(k, len(sets[k]), smallest[k], smallest[k] == k) for k in docs]
    assert _rows(jobs.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_stored_token_ids(spark, corpus):
    folder, docs, _ = corpus
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for key, text in docs.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert _rows(jobs.stored_token_ids(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_best_documents(spark, corpus):
    folder, docs, items = corpus
    counts = {k: Counter(SEARCH_WORD.findall(_lower(t))) for k, t in docs.items()}
    counts = {k: c for k, c in counts.items() if c}
    n_docs, n_words, df = len(counts), sum(c.total() for c in counts.values()), Counter(w for c in counts.values() for w in c)
    expected = []
    for item, text in items.items():
        scores = Counter()
        for word in set(SEARCH_WORD.findall(_lower(text))):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1)))
            for key, of in counts.items():
                m = 10 + 90 * of.total() * n_docs // n_words
                scores[key] += weight * (10**9 * of[word] // (1000 * of[word] + 8 * m))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:10]
        expected += [(item, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert _rows(jobs.best_documents(spark, folder), "item_id", "rank", "doc_id", "score") == expected
