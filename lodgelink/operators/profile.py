"""Data-quality views of the current listings.

These answer "can this listing be linked at all, and what hurts blocking?"
before the quadratic pairing runs: missing or impossible coordinates, names
that clean to nothing, country spellings that block apart, frequent words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.functions import text
from lodgelink.operators.ordering import with_ordinal

FAR_DEGREES = 10.0
TOP_TOKENS = 20


def _blank(c: Column) -> Column:
    return c.rlike("^ *$")


def listing_quality_profile(listings: DataFrame) -> DataFrame:
    name = F.col("hotel_name")
    # Cleaning is projected before the aggregation: it is not allowed inside one.
    rows = listings.withColumn("_clean", text.clean_name(name, F.col("city_name")))
    cleaned = F.col("_clean")
    return rows.groupBy("partner", "country").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(name.isNull() | (name == ""), 1)).alias("null_name"),
        F.count(F.when(F.col("city_name").isNull(), 1)).alias("null_city"),
        F.count(F.when(F.col("rank").isNull(), 1)).alias("null_rank"),
        F.count(F.when(F.col("lat").isNull() | F.col("long").isNull(), 1)).alias("null_coords"),
        F.count(F.when((F.col("lat") == 0) & (F.col("long") == 0), 1)).alias("zero_coords"),
        F.count(F.when(_blank(cleaned), 1)).alias("empty_clean"),
        F.count(F.when(F.col("rank").isNotNull() & F.col("lat").isNotNull() & F.col("long").isNotNull(), 1)).alias("linkable"),
    )


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``; an even count averages the middle two.

    No group is gathered in one place: the values are range-sorted by
    ``(group, value)`` (a hot group spans many partitions), each row takes its
    global position, and the middle positions of each group are picked out.
    """
    rows = values.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    ranked = with_ordinal(rows, [group, value], "_at")
    bounds = ranked.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offset = F.col("_at") - F.col("_first")
    middle = (offset == F.floor((F.col("_n") - 1) / 2)) | (offset == F.floor(F.col("_n") / 2))
    return ranked.join(bounds, group).where(middle).groupBy(group).agg(F.avg(value).alias("median"))


def invalid_coordinates(listings: DataFrame) -> DataFrame:
    """Listings whose coordinates are missing, zero, out of range or far from their country."""
    lat, lng = F.col("lat"), F.col("long")
    problem = (
        F.when(lat.isNull() | lng.isNull(), F.lit("missing"))
        .when((lat == 0) & (lng == 0), F.lit("zero"))
        .when((lat < -90) | (lat > 90) | (lng < -180) | (lng > 180), F.lit("out_of_range"))
    )
    flagged = listings.select("listing_id", "partner", "country", "lat", "long", problem.alias("problem"))
    sane = flagged.where(F.col("problem").isNull())
    med_lat = exact_median(sane, "country", "lat").withColumnRenamed("median", "m_lat")
    med_long = exact_median(sane, "country", "long").withColumnRenamed("median", "m_long")
    d_lat = F.col("lat") - F.col("m_lat")
    d_long = F.col("long") - F.col("m_long")
    far = F.sqrt(d_lat * d_lat + d_long * d_long) > F.lit(FAR_DEGREES)
    with_far = (
        flagged.join(med_lat, "country", "left").join(med_long, "country", "left")
        .withColumn("problem", F.coalesce(F.col("problem"), F.when(F.col("country").isNotNull() & far, F.lit("far"))))
    )
    return with_far.where(F.col("problem").isNotNull()).select("listing_id", "partner", "problem")


def country_variants(listings: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) with two or more raw spellings."""
    rows = listings.where(F.col("country").isNotNull())
    normal = F.lower(F.regexp_replace("country", r"^\s+|\s+$", ""))
    grouped = rows.groupBy(normal.alias("normal_country")).agg(
        F.array_sort(F.collect_set("country")).alias("spellings"),
        F.count(F.lit(1)).alias("listings"),
    )
    return grouped.where(F.size("spellings") >= 2)


def name_token_frequencies(listings: DataFrame, top: int = TOP_TOKENS) -> DataFrame:
    """The most common cleaned-name words per country, each counted once per listing."""
    words = F.array_distinct(text.word_array(text.remove_stop_words(F.col("hotel_name"))))
    tokens = listings.where(F.col("country").isNotNull()).select("country", F.explode(words).alias("token"))
    counts = tokens.groupBy("country", "token").agg(F.count(F.lit(1)).alias("listings"))
    order = Window.partitionBy("country").orderBy(F.desc("listings"), F.asc("token"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top)
