"""Table-level cleaning of listings and labelled pairs.

Cleaning is done once per listing or pair side, before any pairing, so its
cost grows with the rows, not with the quadratic number of candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.functions import text

PAIR_SIDE_FIELDS = ("hotel_name", "country", "city_name", "rank", "lat", "long")


def clean_listings(listings: DataFrame) -> DataFrame:
    """``listing_id, partner, country, clean_name, clean_city`` per listing.

    The name is cleaned with the raw city (before the city itself is cleaned);
    the country is left exactly as delivered.
    """
    return listings.select(
        "listing_id", "partner", "country",
        text.clean_name(F.col("hotel_name"), F.col("city_name")).alias("clean_name"),
        text.clean_city(F.col("city_name")).alias("clean_city"),
    )


def strip_latin1_listings(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id",
        text.strip_latin1(F.col("hotel_name")).alias("name"),
        text.strip_latin1(F.col("city_name")).alias("city"),
    )


def remove_stop_words_listings(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id", text.remove_stop_words(F.col("hotel_name")).alias("name"))


def remove_city_tokens_listings(listings: DataFrame) -> DataFrame:
    name = text.remove_stop_words(F.col("hotel_name"))
    return listings.select("listing_id", text.remove_city_tokens(name, F.col("city_name")).alias("name"))


def clean_listings_token_mode(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id", text.clean_name_token_mode(F.col("hotel_name"), F.col("city_name")).alias("clean_name")
    )


def one_per_pair(pairs: DataFrame) -> DataFrame:
    """Labelled pairs loaded twice are identical copies: keep one per ``pair_id``."""
    return pairs.dropDuplicates(["pair_id"])


def clean_labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Both sides of every known match cleaned, one row per ``pair_id``."""
    p = one_per_pair(pairs)
    cols = ["pair_id"]
    for s in ("a", "b"):
        cols += [
            text.clean_name(F.col(f"{s}_hotel_name"), F.col(f"{s}_city_name")).alias(f"{s}_name"),
            F.col(f"{s}_country"),
            text.clean_city(F.col(f"{s}_city_name")).alias(f"{s}_city"),
            F.col(f"{s}_rank"), F.col(f"{s}_lat"), F.col(f"{s}_long"),
        ]
    return p.select(*cols)


def split_pair_sides(pairs: DataFrame) -> DataFrame:
    """One listing row per side of each known match."""
    p = one_per_pair(pairs)
    sides = F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{s}_listing_id").alias("listing_id"),
                 *[F.col(f"{s}_{f}").alias(f) for f in PAIR_SIDE_FIELDS])
        for s in ("a", "b")
    ])
    return p.select("pair_id", F.explode(sides).alias("s")).select("pair_id", "s.*")


def pairs_from_sides(sides: DataFrame) -> DataFrame:
    """Rebuild pair rows from a side table (the inverse of ``split_pair_sides``)."""
    def side(tag: str) -> DataFrame:
        rows = sides.where(F.col("side") == tag)
        return rows.select("pair_id", F.col("listing_id").alias(f"{tag}_listing_id"),
                           *[F.col(f).alias(f"{tag}_{f}") for f in PAIR_SIDE_FIELDS])

    return side("a").join(side("b"), "pair_id")


def empty_clean_names(listings: DataFrame) -> DataFrame:
    """Listings whose cleaned name is empty or blank."""
    cleaned = listings.select(
        "listing_id", "partner", "country", "hotel_name",
        text.clean_name(F.col("hotel_name"), F.col("city_name")).alias("clean_name"),
    )
    return cleaned.where(F.col("clean_name").rlike("^ *$"))
