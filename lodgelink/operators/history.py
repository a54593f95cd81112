"""When matches held: from the arrival of listing versions to periods of matched pairs.

At any moment a listing stands as the newest version that has arrived by then says. The
moments at which its matching fields change cut its life into periods, and two listings
match while periods of both overlap that the tree accepts together.

A listing's versions are ordered by day first and then within the day, so a listing with
very many versions is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.functions import tree as trees
from lodgelink.operators import candidates, versions
from lodgelink.workspace import stage

#: Fields whose change can end or begin a match.
MATCHING_FIELDS = ("partner", "hotel_name", "country", "city_name", "rank", "lat", "long", "deleted")

_END_OF_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
_OF_LISTING, _OF_DAY = ["listing_id"], ["listing_id", "day"]


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", versions.utc_date(F.col("valid_from")))


def _matching(version: str) -> Column:
    return F.struct(*(F.col(f"{version}.{c}") for c in MATCHING_FIELDS))


def _changes(listing_versions: DataFrame) -> DataFrame:
    """``listing_id, valid_from, version``: each arrival after which a listing's matching fields are others than before."""
    arrivals = stage(_with_day(
        listing_versions.groupBy("listing_id", F.col("ingested_at").alias("valid_from")).agg(F.max(versions.version_order()).alias("arrived"))
    ), "arrivals")
    earlier_days = Window.partitionBy(*_OF_LISTING).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = arrivals.groupBy(*_OF_DAY).agg(F.max("arrived").alias("newest")).select(
        *_OF_DAY, F.max("newest").over(earlier_days).alias("carried")
    )
    within = Window.partitionBy(*_OF_DAY).orderBy("valid_from")
    before = F.max("arrived").over(within.rowsBetween(Window.unboundedPreceding, -1))
    stood = arrivals.join(days, _OF_DAY).withColumn("before", F.greatest("carried", before)).withColumn(
        "version", F.greatest("before", "arrived")
    )
    changed = F.col("before").isNull() | ~_matching("version").eqNullSafe(_matching("before"))
    return stood.where(changed).select(*_OF_DAY, "valid_from", "version")


def listing_periods(listing_versions: DataFrame) -> DataFrame:
    """The periods of every listing in which its matching fields stay the same, without those in which it is deleted.

    ``listing_id``, the fields, ``valid_from`` and ``valid_to``: the first moment of the
    period and of the next one; null when it lasts. Repeated and late rows count from
    their arrival.
    """
    changes = stage(_changes(listing_versions), "changes")
    following = Window.partitionBy(*_OF_LISTING).orderBy("day")
    days = changes.groupBy(*_OF_DAY).agg(F.min("valid_from").alias("first")).select(
        *_OF_DAY, F.lead("first").over(following).alias("next_day")
    )
    next_change = F.lead("valid_from").over(Window.partitionBy(*_OF_DAY).orderBy("valid_from"))
    periods = changes.join(days, _OF_DAY).withColumn("valid_to", F.coalesce(next_change, F.col("next_day")))
    return periods.where("not version.deleted").select(
        "listing_id", *(F.col(f"version.{c}") for c in versions.LISTING_FIELDS), "valid_from", "valid_to"
    )


def match_history(listing_versions: DataFrame, tree: trees.Tree) -> DataFrame:
    """``id_a, id_b, valid_from, valid_to`` for every unbroken period in which the tree matches two listings.

    ``valid_to`` is the first moment at which they no longer match, null while they do. A
    pair that is lost and found again has several rows. The rows that hold at a moment
    are the matches among the listings as they stood then.
    """
    a, b = candidates.partner_sides(candidates.prepared_listings(listing_periods(listing_versions), extra=["valid_from", "valid_to"]))
    end = lambda side: F.coalesce(f"{side}_valid_to", F.lit(_END_OF_TIME))
    overlap = (F.col("a_valid_from") < end("b")) & (F.col("b_valid_from") < end("a"))
    matched = candidates.accepted_pairs(a, b, tree, overlap, (["id_a", "a_valid_from"], ["id_b", "b_valid_from"])).select(
        "id_a", "id_b", F.greatest("a_valid_from", "b_valid_from").alias("valid_from"), F.least("a_valid_to", "b_valid_to").alias("valid_to")
    )
    # Periods of a pair never overlap; those that adjoin are one.
    of_pair = Window.partitionBy("id_a", "id_b").orderBy("valid_from")
    begins = (~F.col("valid_from").eqNullSafe(F.lag("valid_to").over(of_pair))).cast("int")
    numbered = matched.withColumn("begins", begins).withColumn("period", F.sum("begins").over(of_pair))
    return numbered.groupBy("id_a", "id_b", "period").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).drop("period")
