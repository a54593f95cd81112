"""The whole pipeline on documents with planted faults."""

from __future__ import annotations

import corpus_pipeline


def test_faulty_documents_go_and_clean_ones_stay(spark, sf001, scratch):
    """Made up for the test: one more exact copy, near copy and benchmark passage of known documents, and odd rows."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    clean = {r.doc_id: r.text for r in corpus_pipeline.run(spark, sf001).collect()}
    assert len(clean) > 500
    first = sorted(k for k in clean if len(clean[k].split()) > 100)[:3]
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    planted = [(900_001, clean[first[0]]), (900_002, clean[first[1]] + " end"), (900_003, clean[first[2]] + " " + passage)]
    rows = [(k, t, "en", "src1", len(t)) for k, t in planted] + [(None, None, None, None, None), (900_004, "", None, None, 0)]
    spark.createDataFrame(rows, docs.schema).unionByName(docs).write.parquet(f"{scratch}/documents.parquet")
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    # Of exact copies the largest key stays, of near copies the smallest.
    assert 900_001 in left and first[0] not in left
    assert 900_002 not in left and first[1] in left
    assert 900_003 not in left
    assert set(clean) - {first[0], first[2]} <= left


def test_stages_keep_the_columns(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, tiny).schema.names == docs.schema.names, name
        assert step(spark, docs.limit(0), tiny).count() == 0, name
