"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.llm import (
    byte_pairs,
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    near_duplicates,
    quality,
    repeated_bytes,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    word_pieces,
)
from lodgelink.sources.tables import read_table
from lodgelink.workspace import new_folder, stage

#: The id that closes a document in token files.
END = 2

#: Labelled documents that the quality model learns from, at most.
LABELLED_ROWS = 50_000

#: Documents that score lower are of poor quality.
GOOD_SCORE = 0.3


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from learning, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that stand in 10-word windows of benchmark items, and the items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays among those with the same text."""
    docs = read_table(spark, tables_dir, "documents")
    found = exact_dedup.find_repeats(docs)
    return found.select(
        F.col("row_key").alias("doc_id"),
        F.col("keep_key").alias("keep_id"),
        F.col("n_seen").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.where(~_held_out(4, 2)))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score", "ambiguous").withColumn("held_out", _held_out(4, 2))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.encode_texts(docs, byte_pairs.read_ranks())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of 24 and a slot for every document, with shards of near-equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_rows(rows, F.col("bytes") + 8, 24)
    return placed.select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document and which of them stays."""
    found = near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.count_section_tokens(docs, byte_pairs.read_ranks(), ["doc_id"], token_counts.lines(F.col("text")))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Learned from the labels of four fifths of the documents, or ``LABELLED_ROWS`` of them drawn by the hash of their id.

    The draw comes before the join, so only the texts that the model learns from move.
    """
    labels = read_table(spark, tables_dir, "labels").where("quality is not null").where(~_held_out(5, 0))
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    drawn = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(LABELLED_ROWS))
    return quality.fit_quality(stage(docs.select("doc_id", "text").join(drawn, "doc_id"), "labelled"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, tables_dir)).select("doc.doc_id", "score")
    return scored.withColumns({"held_out": _held_out(5, 0), "predicted": (F.col("score") >= GOOD_SCORE).cast("int")})


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that start earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs)
    return left.select(
        "doc.doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that the corpus holds more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_bytes.remove_repeated_bytes(docs)
    return left.select(
        "doc.doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read back where each document starts and its checksum."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = word_pieces.read_tokenizer()
    width = word_pieces.id_width(tokenizer)
    tokens = stage(word_pieces.encode_words(docs, tokenizer, END, width=width), "token-ids")
    path = new_folder(spark, "token-files")
    token_files.write_token_files(tokens, path, width)
    ids = F.col("token_ids")
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.try_divide(F.octet_length(ids), F.lit(4)).cast("long").alias("n_tokens"),
        F.crc32(ids).alias("ids_crc32"),
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    found = lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
