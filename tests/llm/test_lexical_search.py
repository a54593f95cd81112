"""Ranked search on odd rows, over many slices, and against its statement."""

from __future__ import annotations

import duckdb

import compare
from lodgelink.llm import jobs, lexical_search
from lodgelink.llm.lexical_search import search

DOCS = "doc_id long, text string, word string, item string"


def test_job_equals_statement(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE", 150)
    monkeypatch.setattr(lexical_search, "BUNDLE", 15)
    cols, got = compare.spark_rows(jobs.best_documents(spark, f"{data_dir}/odd"))
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/odd/{table}.parquet')")
    want = compare.duck_rows(con, lexical_search.BEST_DOCUMENTS, cols)
    assert got == want, compare.diff(got, want)


def test_odd_rows(spark):
    """Made up for the test: repeated and null keys, repeated items, texts without words, ties."""
    docs = [(5, "red fox"), (4, "red fox"), (4, "red fox"), (9, None), (None, "red fox"), (2, "blue whale"), (3, "?!"), (6, "whale " * 9000)]
    items = [(1, "Red?"), (1, "Red?"), (1, "BLUE"), (None, "fox"), (2, ""), (3, None), (4, "unknown")]
    docs = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    items = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, id int")
    found = {(r.item, r.rank): r.id for r in search(docs, items).collect()}
    assert found == {(1, 1): 2, (1, 2): 4, (1, 3): 5, (None, 1): 4, (None, 2): 5}
    assert search(docs, items.limit(0)).count() == search(docs.limit(0), items).count() == 0
