"""Token files give back what was written, as a whole and in part, and notice damage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from lodgelink.llm import token_files
from lodgelink.llm.token_files import Coder, read_token_files, write_token_files
from lodgelink.llm.word_pieces import encode_words, encoder_for, id_width, read_tokenizer


def _packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_segments_round_trip(monkeypatch):
    monkeypatch.setattr(token_files, "MARK", 5000)
    for n in (0, 1, 2047, 2048, 2049, 5000, 12_345):
        ids = np.minimum(np.random.default_rng(n).zipf(1.2, n), 60_000).astype("<u4")
        coder = Coder(*np.unique(ids, return_counts=True))
        segments = coder.pack(ids)
        sizes = [min(5000, n - at) for at in range(0, n, 5000)]
        assert [coder.unpack(s, size).tolist() for s, size in zip(segments, sizes)] == [
            ids[at : at + 5000].tolist() for at in range(0, n, 5000)
        ]
    damaged = segments[0]._replace(words=bytes(len(segments[0].words)))
    with pytest.raises(ValueError, match="damaged"):
        coder.unpack(damaged, 5000)


def test_documents_come_back_in_order(spark, scratch, monkeypatch):
    """Made up for the test: null and repeated keys, empty, null and long lists of ids."""
    rng = random.Random(4)
    rows = [(k, _packed(rng.choices(range(300), k=rng.choice([0, 1, 5, 700])))) for k in rng.sample(range(1000), 60)]
    rows += [(rows[0][0], b""), (None, _packed([7, 8])), (2000, None), (2001, _packed([299] * 20_000))]
    monkeypatch.setattr(token_files, "BLOCK", 3000)
    tokens = spark.createDataFrame(rows, "key long, token_ids binary").repartition(4)
    write_token_files(tokens, f"{scratch}/tokens")
    ordered = sorted(((k, i or b"") for k, i in rows), key=lambda r: (r[0] is not None, r[0] or 0, len(r[1])))
    expected, start = [], 0
    for key, ids in ordered:
        expected.append((key, start, ids))
        start += len(ids) // 4
    order = lambda r: (r[1], r[0] is not None, r[0] or 0, r[2])
    read = lambda *places: sorted(((r.key, r.start, bytes(r.token_ids)) for r in read_token_files(spark, f"{scratch}/tokens", *places).collect()), key=order)
    assert read() == sorted(expected, key=order)
    for low, high in ((0, 1), (1500, 1501), (4000, 9000), (start - 1, start), (start, start + 5)):
        assert read((low, high)) == sorted((r for r in expected if r[2] and r[1] < high and r[1] + len(r[2]) // 4 > low), key=order)


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "key long, token_ids binary"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_words_are_encoded_as_the_library_does(spark):
    """Made up for the test: special tokens, letters that change with case, white space of all kinds, long words."""
    texts = ["Σίσυφος ΣΑΣ", "á ́b", "<|endoftext|> x<|startoftext|>y", "it 's o'clock's", "\x1c a\x85b\xa0c　d\te\r\nf", "ab" * 5000, "漢字 かな", "İI ﬁ ǅ", None, ""]
    library = encoder_for(read_tokenizer())._tokenizer
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.key: np.frombuffer(r.token_ids, "<u4").tolist() for r in encode_words(docs, read_tokenizer(), 2).collect()}
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_narrow_ids_are_the_same_ids(spark, scratch):
    docs = spark.createDataFrame([(1, "some words, again some words"), (2, None)], "doc_id long, text string")
    tokenizer = read_tokenizer()
    assert id_width(tokenizer) == 2
    for width in (2, 4):
        write_token_files(encode_words(docs, tokenizer, 2, width=width), f"{scratch}/w{width}", width)
    narrow, wide = (sorted(map(tuple, read_token_files(spark, f"{scratch}/w{width}").collect())) for width in (2, 4))
    assert narrow == wide and narrow[1][2] == _packed([2])
