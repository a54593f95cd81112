"""Candidate pairs of partner listings and their features.

Listings of partner ``p1`` (side a) and ``p2`` (side b) are paired when their
country values are exactly equal: case and blanks matter, ``''`` joins ``''``
and null joins nothing. Only linkable listings take part (rank, lat and long
present). Each side is cleaned and narrowed to the columns the features need
and written once, then blocked with the skew-spreading join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.functions import distances, text
from lodgelink.functions import tree as trees
from lodgelink.operators.blocking import block_join
from lodgelink.operators.cleaning import one_per_pair
from lodgelink.workspace import stage

SIDE_A_PARTNER = "p1"
SIDE_B_PARTNER = "p2"


def linkable(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("rank").isNotNull() & F.col("lat").isNotNull() & F.col("long").isNotNull())


def cleaned_side(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Narrow, cleaned rows: kept columns, country, name, rank, lat, long."""
    return rows.select(
        *keep, "country",
        text.clean_name(F.col("hotel_name"), F.col("city_name")).alias("name"),
        "rank", "lat", "long",
    )


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])


def prepared_listings(listings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Linkable listings cleaned once and written: the input of every pairing."""
    rows = linkable(listings)
    return stage(cleaned_side(rows, ["listing_id", "partner", *extra]), "prepared-listings")


def partner_sides(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    a = prefixed(prepared.where(F.col("partner") == SIDE_A_PARTNER).drop("partner"), "a")
    b = prefixed(prepared.where(F.col("partner") == SIDE_B_PARTNER).drop("partner"), "b")
    return a.withColumnRenamed("a_listing_id", "id_a"), b.withColumnRenamed("b_listing_id", "id_b")


def candidate_pairs(prepared: DataFrame) -> DataFrame:
    """Every same-country p1 x p2 pair, with both cleaned sides."""
    a, b = partner_sides(prepared)
    return block_join(a, "a_country", "id_a", b, "b_country", "id_b")


def feature_columns(a: str = "a", b: str = "b") -> dict[str, Column]:
    return {
        "name_dist": distances.name_distance(F.col(f"{a}_name"), F.col(f"{b}_name")),
        "geo_dist": distances.geo_distance(F.col(f"{a}_lat"), F.col(f"{a}_long"), F.col(f"{b}_lat"), F.col(f"{b}_long")),
        "rank_dist": distances.rank_distance(F.col(f"{a}_rank"), F.col(f"{b}_rank")),
    }


def with_features(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    return pairs.withColumns(feature_columns(a, b))


def feature_vector(names: Sequence[str] = distances.FEATURES) -> list[Column]:
    return [F.col(n) for n in names]


def block_candidates(listings: DataFrame) -> DataFrame:
    """``id_a, id_b, country`` for every candidate pair of current listings."""
    return candidate_pairs(prepared_listings(listings)).select("id_a", "id_b", F.col("a_country").alias("country"))


def candidate_features(listings: DataFrame) -> DataFrame:
    """The three distances of every candidate pair."""
    pairs = with_features(candidate_pairs(prepared_listings(listings)))
    return pairs.select("id_a", "id_b", *distances.FEATURES)


def nearby_pairs(a: DataFrame, b: DataFrame, reach: float, condition: Column, ids: tuple[list[str], list[str]],
                 within: Sequence[str] = ("country",)) -> DataFrame:
    """Pairs of both sides at most ``reach`` degrees apart that are equal in the columns ``within`` and meet ``condition``.

    Side a stands in the cell of a grid that holds its coordinates, side b in that cell
    and the eight around it, so the work follows the listings of a place, not of a country.
    """
    size = max(reach * (1 + 1e-9), 1e-9)
    x, y = ((F.floor(F.col(c) / size) for c in of) for of in (("a_lat", "b_lat"), ("a_long", "b_long")))
    (a_x, b_x), (a_y, b_y) = x, y
    steps = F.explode(F.array(*(F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1))))
    key = lambda side, *cell: F.struct(*(F.col(f"{side}_{c}").alias(c) for c in within), *cell)
    a, b = _with_all(a, "a", within), _with_all(b, "b", within)
    a = a.withColumn("a_cell", key("a", a_x.alias("x"), a_y.alias("y")))
    b = b.withColumn("step", steps).withColumn("b_cell", key("b", (b_x + F.col("step.x")).alias("x"), (b_y + F.col("step.y")).alias("y")))
    close = feature_columns()["geo_dist"] <= reach
    return block_join(a, "a_cell", ids[0], b, "b_cell", ids[1], condition=close & condition).drop("a_cell", "b_cell", "step")


def _with_all(rows: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    """Rows of a side without a null in the columns."""
    return rows.dropna(subset=[f"{side}_{c}" for c in columns]) if columns else rows


def accepted_pairs(a: DataFrame, b: DataFrame, tree: trees.Tree, condition: Column | None = None,
                   ids: tuple[list[str], list[str]] = (["id_a"], ["id_b"]), within: Sequence[str] = ("country",),
                   unordered: bool = False, more: dict[str, Column] | None = None) -> DataFrame:
    """Pairs equal in the columns ``within`` that the tree accepts, with both sides and their features.

    Where the tree accepts no pair beyond some geographic distance, only pairs within it
    are formed; otherwise every pair of a block is. ``ids`` tell the rows of a side apart.
    With ``unordered`` both sides are the same rows, and each two of them come out once.
    ``more`` holds the tree's features behind the three distances.
    """
    condition = F.lit(True) if condition is None else condition
    reach = trees.reach(tree, distances.FEATURES.index("geo_dist"))

    def form(a: DataFrame, b: DataFrame) -> DataFrame:
        if reach < math.inf:
            once = F.col(ids[0][0]) < F.col(ids[1][0]) if unordered else F.lit(True)
            return nearby_pairs(a, b, reach, once & condition, ids, within)
        a, b = (_with_all(rows, s, within).withColumn(f"{s}_block", F.struct(*(F.col(f"{s}_{c}").alias(c) for c in within)))
                for rows, s in ((a, "a"), (b, "b")))
        return block_join(a, "a_block", ids[0], b, "b_block", ids[1], condition=condition, unordered=unordered).drop("a_block", "b_block")

    return _accepted(form, a, b, tree, more)


def _accepted(form: Callable[[DataFrame, DataFrame], DataFrame], a: DataFrame, b: DataFrame, tree: trees.Tree,
              more: dict[str, Column] | None = None) -> DataFrame:
    """The pairs that the tree accepts of those that ``form`` makes of two sides, with their features.

    Names are compared only where they decide. Pairs of long names are formed apart,
    because one of them can cost as much as thousands of others.
    """
    names = F.col("a_name"), F.col("b_name")
    features = feature_columns() | (more or {})
    worth = trees.may_predict(tree, list(features.values()), distances.FEATURES.index("name_dist"), distances.least_name_distance(*names))
    long_a, long_b = map(distances.is_long_name, names)
    usual = form(a, b).where(worth & ~(long_a & long_b))
    # A row made of an array stays between the features and the tree: merged, each split would compute its feature again.
    usual = usual.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in features.items())))))
    slow = form(a.where(long_a), b.where(long_b)).where(worth)
    slow = slow.withColumns(features | {"name_dist": distances.long_name_distance(*names)})
    return usual.unionByName(slow).where(trees.predict(tree, feature_vector(list(features))) == 1.0)


def matches_across_countries(listings: DataFrame, tree: trees.Tree) -> DataFrame:
    """Pairs that the tree accepts although their countries differ or are missing.

    ``id_a, id_b, country_a, country_b, name_dist, geo_dist``. Countries are compared
    exactly, and a missing one differs from all. The tree must bound the geographic
    distance of what it accepts: without such a bound every listing would have to meet
    every other.
    """
    reach = trees.reach(tree, distances.FEATURES.index("geo_dist"))
    if reach == math.inf:
        raise ValueError("the tree accepts pairs at any geographic distance")
    a, b = partner_sides(prepared_listings(listings))
    differ = ~F.coalesce(F.col("a_country") == F.col("b_country"), F.lit(False))
    form = lambda a, b: nearby_pairs(a, b, reach, differ, (["id_a"], ["id_b"]), within=())
    return _accepted(form, a, b, tree).select(
        "id_a", "id_b", F.col("a_country").alias("country_a"), F.col("b_country").alias("country_b"), "name_dist", "geo_dist"
    )


def link_with_tree(listings: DataFrame, tree: trees.Tree) -> DataFrame:
    """Candidate pairs the tree predicts as the same hotel: ``id_a, id_b``."""
    return matches_with_features(listings, tree).select("id_a", "id_b")


def normalised_country(listings: DataFrame) -> DataFrame:
    """Listings with the country trimmed and lower-cased, so spelling variants block together."""
    return listings.withColumn("country", F.lower(F.trim(F.col("country"))))


def matches_with_features(listings: DataFrame, tree: trees.Tree) -> DataFrame:
    a, b = partner_sides(prepared_listings(listings))
    return accepted_pairs(a, b, tree).select("id_a", "id_b", *distances.FEATURES)


def city_distance(listings: DataFrame) -> DataFrame:
    """Raw edit distance between the two city names of every candidate pair."""
    rows = linkable(listings).select(
        "listing_id", "partner", "country", F.coalesce("city_name", F.lit("")).alias("city")
    )
    prepared = stage(rows, "prepared-cities")
    a = prefixed(prepared.where(F.col("partner") == SIDE_A_PARTNER).drop("partner"), "a").withColumnRenamed("a_listing_id", "id_a")
    b = prefixed(prepared.where(F.col("partner") == SIDE_B_PARTNER).drop("partner"), "b").withColumnRenamed("b_listing_id", "id_b")
    pairs = block_join(a, "a_country", "id_a", b, "b_country", "id_b")
    return pairs.select("id_a", "id_b", distances.edit_distance(F.col("a_city"), F.col("b_city")).alias("city_dist"))


def block_pair_counts(listings: DataFrame) -> DataFrame:
    """Size and skew of country blocking, computed from counts only."""
    rows = linkable(listings).where(F.col("country").isNotNull())
    counts = rows.groupBy("country").agg(
        F.count(F.when(F.col("partner") == SIDE_A_PARTNER, 1)).alias("n_a"),
        F.count(F.when(F.col("partner") == SIDE_B_PARTNER, 1)).alias("n_b"),
    ).withColumn("pairs", F.col("n_a") * F.col("n_b"))
    # The window runs over one row per country, not over listings.
    total = F.sum("pairs").over(Window.partitionBy())
    return counts.withColumn(
        "share", F.when(total == 0, F.lit(0.0)).otherwise(F.col("pairs") / total)
    ).select("country", "n_a", "n_b", "pairs", "share")



def city_block_counts(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per country: candidate pairs with and without the city in the block, and the known matches that a city block keeps.

    Computed from counts only. ``pairs`` are the known matches.
    """
    rows = stage(listings.select(
        "listing_id", "partner", "country", text.clean_city(F.col("city_name")).alias("city"),
        F.expr("rank is not null and lat is not null and long is not null and country is not null").alias("linkable"),
    ), "cities")
    n_a, n_b = (F.count(F.when(F.col("linkable") & (F.col("partner") == p), 1)) for p in (SIDE_A_PARTNER, SIDE_B_PARTNER))
    blocks = rows.groupBy("country", "city").agg(n_a.alias("n_a"), n_b.alias("n_b"))
    city_pairs = F.col("n_a") * F.col("n_b")
    counts = blocks.groupBy("country").agg(
        (F.sum("n_a") * F.sum("n_b")).alias("country_pairs"), F.sum(city_pairs).alias("city_pairs"), F.max(city_pairs).alias("largest_block")
    )
    a, b = (rows.select(F.col("listing_id").alias(f"{s}_listing_id"), F.struct("country", "city").alias(s)) for s in "ab")
    same = (F.col("a.country") == F.col("b.country")) & (F.col("a.city") == F.col("b.city"))
    known = one_per_pair(pairs).select("a_listing_id", "b_listing_id").join(a, "a_listing_id").join(b, "b_listing_id")
    kept = known.groupBy(F.col("a.country").alias("of")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count(F.when(same, 1)).alias("same_block")
    )
    labelled, same_block = (F.coalesce(c, F.lit(0)) for c in ("labelled", "same_block"))
    return counts.join(kept, F.col("country").eqNullSafe(F.col("of")), "left").select(
        "country", "country_pairs", "city_pairs", "largest_block", labelled.alias("labelled"), same_block.alias("same_block"),
        (F.col("same_block") / F.col("labelled")).alias("recall"),
    )
