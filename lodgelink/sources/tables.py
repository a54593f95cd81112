"""Typed access to the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("hotel_listings", "feed_lines", "labelled_pairs", "geocode_responses", "tree_nodes")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def hotel_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_listings")


def labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_pairs")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocode_responses")


def tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tree_nodes")
