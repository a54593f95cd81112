"""Working with the match table: best matches, coverage, clusters, quality.

The linker's output is many-to-many. These jobs reduce it (best and mutual
best matches), explain what is missing (unmatched listings), group listings
into hotels (connected components), and measure it against known matches.
All reductions are map-side-combined aggregations keyed by listing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.functions import tree as trees
from lodgelink.operators.candidates import SIDE_A_PARTNER, SIDE_B_PARTNER, accepted_pairs, linkable, prefixed, prepared_listings
from lodgelink.operators.cleaning import one_per_pair
from lodgelink.operators.graph import connected_components
from lodgelink.workspace import stage


def best_match_per_listing(scored_matches: DataFrame) -> DataFrame:
    """Per ``id_a``: smallest name, then geo, then rank distance, then ``id_b``."""
    best = F.min(F.struct("name_dist", "geo_dist", "rank_dist", "id_b"))
    return scored_matches.groupBy("id_a").agg(best.alias("b"), F.count(F.lit(1)).alias("matches")).select(
        "id_a", "b.id_b", "b.name_dist", "b.geo_dist", "matches"
    )


def mutual_best_matches(scored_matches: DataFrame) -> DataFrame:
    """Matches that are the best of both their listings."""
    best_for_a = scored_matches.groupBy("id_a").agg(
        F.min(F.struct("name_dist", "geo_dist", "rank_dist", "id_b"))["id_b"].alias("id_b")
    )
    best_for_b = scored_matches.groupBy("id_b").agg(
        F.min(F.struct("name_dist", "geo_dist", "rank_dist", "id_a"))["id_a"].alias("id_a")
    )
    return best_for_a.join(best_for_b, ["id_a", "id_b"]).select("id_a", "id_b")


def unmatched_listings(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Current listings in no match, with 'not_linkable', 'no_candidate' or 'no_match'."""
    matched = matches.select(F.col("id_a").alias("listing_id")).unionByName(
        matches.select(F.col("id_b").alias("listing_id"))
    ).distinct()
    other = F.when(F.col("partner") == SIDE_A_PARTNER, F.lit(SIDE_B_PARTNER)).when(
        F.col("partner") == SIDE_B_PARTNER, F.lit(SIDE_A_PARTNER)
    )
    blocks = linkable(listings).where(F.col("country").isNotNull()).select(
        F.col("partner").alias("_p"), F.col("country").alias("_c")
    ).distinct()
    ok = F.col("rank").isNotNull() & F.col("lat").isNotNull() & F.col("long").isNotNull()
    rows = (
        listings.join(matched, "listing_id", "left_anti")
        .withColumn("_other", other)
        .join(blocks, (F.col("_other") == F.col("_p")) & (F.col("country") == F.col("_c")), "left")
    )
    reason = (
        F.when(~ok, F.lit("not_linkable"))
        .when(F.col("_p").isNull(), F.lit("no_candidate"))
        .otherwise(F.lit("no_match"))
    )
    return rows.select("listing_id", "partner", "country", reason.alias("reason"))


def partner_duplicates(listings: DataFrame, tree: trees.Tree) -> DataFrame:
    """Pairs of one partner's listings that the tree calls the same hotel."""
    prepared = prepared_listings(listings)
    a, b = (prefixed(prepared, s).withColumnRenamed(f"{s}_listing_id", f"id_{s}") for s in "ab")
    return accepted_pairs(a, b, tree, within=("partner", "country"), unordered=True).select(
        F.col("a_partner").alias("partner"), F.least("id_a", "id_b").alias("id_low"), F.greatest("id_a", "id_b").alias("id_high")
    )


def match_clusters(matches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Listings grouped into hotels: components of matches and duplicates."""
    edges = matches.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")).unionByName(
        duplicates.select(F.col("id_low").alias("src"), F.col("id_high").alias("dst"))
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("listing_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def match_counts_by_country(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Candidates (from block sizes) and matches per country."""
    from lodgelink.operators.candidates import block_pair_counts

    blocks = block_pair_counts(listings).where(F.col("pairs") > 0).select("country", F.col("pairs").alias("candidates"))
    country_of_a = linkable(listings).where(F.col("partner") == SIDE_A_PARTNER).select(
        F.col("listing_id").alias("id_a"), "country"
    )
    per_country = matches.join(country_of_a, "id_a").groupBy("country").agg(
        F.count(F.lit(1)).alias("matches"),
        F.countDistinct("id_a").alias("matched_a"),
        F.countDistinct("id_b").alias("matched_b"),
    )
    return blocks.join(per_country, "country", "left").select(
        "country", "candidates",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.coalesce("matched_a", F.lit(0)).alias("matched_a"),
        F.coalesce("matched_b", F.lit(0)).alias("matched_b"),
        (F.coalesce("matches", F.lit(0)) / F.col("candidates")).alias("match_rate"),
    )


def known_links(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id_a, id_b`` of the known matches between current listings."""
    ids = listings.select("listing_id")
    return (
        one_per_pair(pairs)
        .where(F.col("a_listing_id").isNotNull() & F.col("b_listing_id").isNotNull())
        .select(F.col("a_listing_id").alias("id_a"), F.col("b_listing_id").alias("id_b"))
        .distinct()
        .join(ids.withColumnRenamed("listing_id", "id_a"), "id_a", "left_semi")
        .join(ids.withColumnRenamed("listing_id", "id_b"), "id_b", "left_semi")
    )


def link_quality_vs_labels(listings: DataFrame, matches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recall of known matches and a precision proxy over matches that touch them."""
    labelled = known_links(listings, pairs)
    label_ids = labelled.select(F.col("id_a").alias("i")).unionByName(labelled.select(F.col("id_b").alias("i"))).distinct()
    m = (
        matches.select("id_a", "id_b")
        .join(labelled.withColumn("_in", F.lit(True)), ["id_a", "id_b"], "left")
        .join(label_ids.withColumnRenamed("i", "id_a").withColumn("_ta", F.lit(True)), "id_a", "left")
        .join(label_ids.withColumnRenamed("i", "id_b").withColumn("_tb", F.lit(True)), "id_b", "left")
        .select(F.lit(False).alias("_label"), F.col("_in").isNotNull().alias("_found"),
                (F.col("_ta").isNotNull() | F.col("_tb").isNotNull()).alias("_touch"))
    )
    rows = labelled.select(F.lit(True).alias("_label"), F.lit(False).alias("_found"), F.lit(False).alias("_touch")).unionByName(m)
    stats = rows.agg(
        F.count(F.when(F.col("_label"), 1)).alias("labelled"),
        F.count(F.when(F.col("_found"), 1)).alias("found"),
        F.count(F.when(F.col("_touch"), 1)).alias("touching"),
        F.count(F.when(F.col("_touch") & ~F.col("_found"), 1)).alias("conflicting"),
    )
    return stats.select(
        "labelled", "found",
        F.when(F.col("labelled") > 0, F.col("found") / F.col("labelled")).alias("recall"),
        "touching", "conflicting",
        F.when(F.col("touching") > 0, (F.col("touching") - F.col("conflicting")) / F.col("touching")).alias("precision_proxy"),
    )


def link_quality_by_country(listings: DataFrame, matches: DataFrame, duplicates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recall and precision of matches per country, judged by the known matches.

    Only matches that touch a listing with a known match are judged. Such a match is
    right when it is a known one, or becomes one when listings are replaced by the
    same partner's duplicates of them. A match counts in the country of its ``id_a``.
    """
    known = stage(known_links(listings, pairs), "known-links")
    ids = known.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    twins = duplicates.select(F.explode(F.array(
        F.struct(F.col("id_low").alias("id"), F.col("id_high").alias("twin")),
        F.struct(F.col("id_high").alias("id"), F.col("id_low").alias("twin")),
    )).alias("d")).select("d.*").join(ids, "id", "left_semi").unionByName(ids.withColumn("twin", F.col("id")))
    twins = stage(twins, "twins")
    a, b = (twins.select(F.col("id").alias(f"id_{s}"), F.col("twin").alias(f"twin_{s}")) for s in "ab")
    right = known.join(a, "id_a").join(b, "id_b").select(F.col("twin_a").alias("id_a"), F.col("twin_b").alias("id_b")).distinct()

    touches = [ids.select(F.col("id").alias(f"id_{s}"), F.lit(True).alias(f"known_{s}")) for s in "ab"]
    touching = matches.select("id_a", "id_b").join(touches[0], "id_a", "left").join(touches[1], "id_b", "left").where("known_a or known_b")
    judged = touching.join(known.withColumn("found", F.lit(1)), ["id_a", "id_b"], "left").join(
        right.withColumn("right", F.lit(1)), ["id_a", "id_b"], "left"
    )
    none = F.lit(0)
    found = F.coalesce("found", none)
    counted = (
        judged.select("id_a", none.alias("labelled"), found.alias("found"), F.lit(1).alias("touching"),
                      (F.coalesce("right", none) - found).alias("via_duplicate"))
        .union(known.select("id_a", F.lit(1), none, none, none))
        .union(ids.select("id", none, none, none, none))
    )
    country = listings.select(F.col("listing_id").alias("id_a"), "country")
    sums = counted.join(country, "id_a").groupBy("country").agg(
        *(F.sum(c).alias(c) for c in ("labelled", "found", "touching", "via_duplicate"))
    )
    return sums.select(
        "country", "labelled", "found", F.try_divide("found", "labelled").alias("recall"),
        "touching", "via_duplicate", F.try_divide(F.col("found") + F.col("via_duplicate"), F.col("touching")).alias("precision"),
    )


def hotel_directory(listings: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per hotel: its listings, and each field from its newest listing that has a value."""
    rows = listings.join(clusters.select("listing_id", "cluster_id"), "listing_id", "left")

    def newest(value: str, *needed: str) -> Column:
        given = reduce(and_, (F.col(c).isNotNull() for c in needed or (value,)))
        return F.max(F.when(given, F.struct("exported_at", -F.col("listing_id"), value)))[value].alias(value)

    return rows.groupBy(F.coalesce("cluster_id", "listing_id").alias("hotel_id")).agg(
        F.sort_array(F.collect_list("listing_id")).alias("listing_ids"),
        *(F.count(F.when(F.col("partner") == p, 1)).alias(f"{p}_listings") for p in (SIDE_A_PARTNER, SIDE_B_PARTNER)),
        *(newest(c) for c in ("hotel_name", "country", "city_name", "rank")),
        newest("lat", "lat", "long"), newest("long", "lat", "long"),
    )
