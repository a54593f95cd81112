"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

import compare
from lodgelink.plans import queries, reference_sql

STATEMENTS = reference_sql.statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_explanations_leaves(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    job = queries.match_explanations(spark, tables).select("id_a", "id_b", "leaf_id")
    cols, got = compare.spark_rows(job)
    want = compare.duck_rows(compare.duck(tables), reference_sql.MATCH_EXPLANATIONS_LEAVES, cols)
    assert got == want, compare.diff(got, want)
