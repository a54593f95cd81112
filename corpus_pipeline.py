"""From raw documents to token ids: poor, repeated and contaminated documents go, the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.llm import byte_pairs, decontamination, exact_dedup, jobs, near_duplicates, quality
from lodgelink.sources.tables import read_table
from lodgelink.workspace import stage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scored = quality.score_quality(docs, jobs.quality_model(spark, docs, tables_dir))
    return scored.where(F.col("score") >= jobs.GOOD_SCORE).select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_repeats(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; a document without a key stays."""
    kept = near_duplicates.find_near_duplicates(docs).where("kept").select(F.col("id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, token count and the digest of the decoded text."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("contamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
