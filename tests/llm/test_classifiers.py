"""Quality and language models on held-out rows and on odd ones."""

from __future__ import annotations

import numpy as np
from lodgelink.llm import jobs, language, quality
from pyspark.sql import functions as F


def test_quality_of_held_out_documents(spark, sf001):
    found = jobs.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = found.where("held_out").select((F.col("predicted") == F.col("quality")).alias("right")).collect()
    assert np.mean([r.right for r in rows]) > 0.95


def test_language_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").select((F.col("lang_pred") == F.col("lang")).alias("right")).collect()
    assert np.mean([r.right for r in rows]) > 0.97


def test_odd_rows_get_defined_answers(spark):
    """Made up for the test: nulls, empty, letterless and very long texts, null labels."""
    train = spark.createDataFrame(
        [("the cat sat", "en", True), ("der Hund und", "de", False), (None, "en", False), ("x", None, None), ("", "de", True)],
        "text string, lang string, good boolean",
    )
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (2, "12 !?", None), (None, "the " * 50_000, "b"), (3, "der und", "c")], "id long, text string, score string")
    found = language.identify_language(docs, language.fit_language(train)).collect()
    assert [(r.doc.id, r.lang_pred) for r in found] == [(1, "und"), (1, "und"), (2, "und"), (None, "en"), (3, "de")]
    assert all(0 <= r.score <= 1 for r in found)
    scored = quality.score_quality(docs, quality.fit_quality(train)).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)


def test_quality_fit_takes_its_rows_evenly(spark, monkeypatch):
    """Made up for the test: half of the labelled texts are null, a quarter are copies of one text."""
    texts = [None, "the same text", None, "word {}"]
    rows = [(i, t and t.format(i), i % 3 == 0) for i, t in enumerate(texts * 500)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    fitted, descend = [], quality._descend
    monkeypatch.setattr(quality, "_descend", lambda found, *rest: fitted.append(found) or descend(found, *rest))
    for size in (400, 5000):
        quality.fit_quality(labelled, max_rows=size)
    copies = quality.features("the same text").tolist()
    assert [len(f) for f in fitted] == [400, 2000]
    assert 160 < sum(len(r) == 0 for r in fitted[0]) < 240
    assert 70 < sum(r.tolist() == copies for r in fitted[0]) < 130


def test_models_without_rows(spark):
    none = spark.createDataFrame([], "text string, lang string, good boolean")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert language.identify_language(docs, language.fit_language(none)).first().lang_pred == "und"
    assert quality.score_quality(docs, quality.fit_quality(none)).first().score == 0.5


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 5, 12, 40):
        codes = language.codewords(n)
        apart = min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i))
        assert apart >= min(n - 1, 4) // 2 + 1
