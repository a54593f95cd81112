"""Known matches: positives, manufactured negatives and the training set.

Every labelled pair is a match. Non-matches are manufactured by pairing the
partner-1 side of one known match with the partner-2 side of every other known
match in the same country. That self-join is quadratic in the size of a
country, so it goes through the skew-spreading block join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.functions import distances
from lodgelink.operators.blocking import block_join
from lodgelink.operators.candidates import feature_columns
from lodgelink.operators.cleaning import clean_labelled_pairs, one_per_pair
from lodgelink.operators.ordering import with_ordinal
from lodgelink.workspace import stage

SIDE_COLUMNS = ("name", "country", "city", "rank", "lat", "long")
NEGATIVE_COLUMNS = (
    ["a_pair_id", "b_pair_id", "label"]
    + [f"a_{c}" for c in SIDE_COLUMNS]
    + [f"b_{c}" for c in SIDE_COLUMNS]
)
TRAINING_COLUMNS = ("a_pair_id", "b_pair_id", "label") + distances.FEATURES


def negative_pairs(clean: DataFrame, fix_latitude: bool = False) -> DataFrame:
    """Non-matching examples from the same-country self-join of known matches.

    Side A is pair x's partner-1 side, side B pair y's partner-2 side, for
    every x != y with ``x.a_country == y.b_country`` (exact) and a non-empty
    ``y.b_name`` (a name of spaces passes). By default side B's latitude is
    ``y.a_lat``, the linker's historical choice; ``fix_latitude`` takes
    ``y.b_lat``.
    """
    x = clean.select(F.col("pair_id").alias("a_pair_id"), *[F.col(f"a_{c}") for c in SIDE_COLUMNS])
    y_lat = F.col("b_lat") if fix_latitude else F.col("a_lat")
    y = clean.where(F.col("b_name") != "").select(
        F.col("pair_id").alias("b_pair_id"),
        *[F.col(f"b_{c}") for c in SIDE_COLUMNS if c != "lat"],
        y_lat.alias("b_lat"),
    )
    joined = block_join(x, "a_country", "a_pair_id", y, "b_country", "b_pair_id",
                        condition=F.col("a_pair_id") != F.col("b_pair_id"))
    return joined.withColumn("label", F.lit(0)).select(*NEGATIVE_COLUMNS)


def positive_pairs(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("pair_id").alias("a_pair_id"), F.col("pair_id").alias("b_pair_id"), F.lit(1).alias("label"),
        *[F.col(f"{s}_{c}") for s in ("a", "b") for c in SIDE_COLUMNS],
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(feature_columns("a", "b")).select(*TRAINING_COLUMNS)


def complete_ranks(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("a_rank").isNotNull() & F.col("b_rank").isNotNull())


def pairs_left_out(clean: DataFrame) -> DataFrame:
    """Pairs that cannot train: a rank is missing on either side."""
    return clean.where(F.col("a_rank").isNull() | F.col("b_rank").isNull()).select(
        "pair_id", "a_rank", "b_rank", F.lit("null_rank").alias("reason")
    )


def training_set(clean: DataFrame, fix_latitude: bool = False) -> DataFrame:
    """Positives plus negatives with their three distances; no rebalancing."""
    usable = stage(complete_ranks(clean), "training-pairs")
    positives = with_pair_features(positive_pairs(usable))
    negatives = with_pair_features(negative_pairs(usable, fix_latitude))
    return positives.unionByName(negatives)


def training_set_from_labelled(pairs: DataFrame, fix_latitude: bool = False) -> DataFrame:
    return training_set(clean_labelled_pairs(pairs), fix_latitude)


def index_pairs(clean: DataFrame) -> DataFrame:
    """Number pairs from 0 by partner-1 cleaned name, ties by ``pair_id``."""
    return with_ordinal(clean.select("pair_id", "a_name"), ["a_name", "pair_id"], "idx")


def labelled_pair_conflicts(pairs: DataFrame) -> DataFrame:
    """Ordered pairs of known matches that share a listing on a side."""
    p = one_per_pair(pairs).select("pair_id", "a_listing_id", "b_listing_id")
    q = p.select(F.col("pair_id").alias("other_pair_id"), F.col("a_listing_id").alias("q_a"), F.col("b_listing_id").alias("q_b"))

    def sharing(col_p: str, col_q: str, tag: str) -> DataFrame:
        return (
            p.where(F.col(col_p).isNotNull())
            .join(q, F.col(col_p) == F.col(col_q))
            .where(F.col("pair_id") != F.col("other_pair_id"))
            .select("pair_id", "other_pair_id", F.lit(tag).alias("tag"))
        )

    both = sharing("a_listing_id", "q_a", "a").unionByName(sharing("b_listing_id", "q_b", "b"))
    tags = F.array_sort(F.collect_set("tag"))
    return both.groupBy("pair_id", "other_pair_id").agg(F.array_join(tags, "").alias("shared"))
