"""Splitting and evaluating labelled pair tables.

Metrics are aggregations; the only windows run over tables already reduced to
one row per distinct score (at most one per tree leaf).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.functions import distances
from lodgelink.functions.hashing import pair_bucket

DEFAULT_SEED = 42
TRAIN_BUCKETS = 7  # of 10: a 70/30 split


def split_bucket(seed: int, buckets: int) -> Column:
    return pair_bucket(seed, F.col("a_pair_id"), F.col("b_pair_id"), buckets)


def train_test_split(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``part``: 'train' for about 70% of pairs, else 'test'.

    The part depends only on the seed and the pair key, so it is the same on
    any partitioning and in any run.
    """
    part = F.when(split_bucket(seed, 10) < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))
    return pairs.withColumn("part", part)


def fold_of(seed: int = DEFAULT_SEED, folds: int = 5) -> Column:
    return split_bucket(seed, folds)


def class_balance(pairs: DataFrame) -> DataFrame:
    total = F.sum("pairs").over(Window.partitionBy())  # over one row per label
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.select("label", "pairs", (F.col("pairs") / total).alias("share"))


def feature_summary(pairs: DataFrame, features=distances.FEATURES) -> DataFrame:
    """Per label and feature: pairs, min, max and mean."""
    long_form = pairs.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("f"),
    )
    return long_form.groupBy("label", "f.feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("f.value").alias("min_value"),
        F.max("f.value").alias("max_value"),
        F.avg("f.value").alias("mean_value"),
    ).select("label", "feature", "pairs", "min_value", "max_value", "mean_value")


def error_summary(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``test_pairs, errors, test_error`` (null without rows)."""
    wrong = F.col("label").cast("double") != F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.count(F.when(wrong, 1)).alias("errors"),
    ).withColumn(
        "test_error", F.when(F.col("test_pairs") > 0, F.col("errors") / F.col("test_pairs"))
    )


def confusion_counts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """All four (label, prediction) cells, empty ones with 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0)], "label int, prediction double")
    counts = scored.groupBy(F.col("label").cast("int").alias("label"), F.col(prediction).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    )


def pr_curve(scored: DataFrame, score: str = "prediction") -> DataFrame:
    """Recall and precision at each distinct score, led by (recall 0, precision 1).

    A point's threshold is its score; true and false positives count rows with
    a score at or above it. Recall is 0 when there are no positives.
    """
    spark = scored.sparkSession
    per_score = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"),
    )
    # One row per distinct score: at most one per leaf of a tree.
    down = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    tp = F.sum("pos").over(down)
    fp = F.sum("neg").over(down)
    positives = F.sum("pos").over(everything)
    points = per_score.select(
        (F.row_number().over(Window.orderBy(F.desc("threshold")))).cast("int").alias("point"),
        "threshold",
        F.when(positives > 0, tp / positives).otherwise(F.lit(0.0)).alias("recall"),
        (tp / (tp + fp)).alias("precision"),
    )
    lead = spark.createDataFrame([(0, None, 0.0, 1.0)], "point int, threshold double, recall double, precision double")
    return lead.unionByName(points)
