"""Pair distances as Spark column expressions.

The features are plain arithmetic and the built-in ``levenshtein``, so a candidate pair
is scored inside whole-stage generated code. For two long names, whose distance table has
up to millions of fields, there is ``long_name_distance``: it fills a column of the table
at a time.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature order of the linker's vectors: index 0, 1, 2 (and 3 when geocoding).
FEATURES = ("name_dist", "geo_dist", "rank_dist")
PLACE_FEATURES = FEATURES + ("same_place",)

# Distinct values of the categorical features the tree learner is told about.
RANK_CATEGORIES = 6
PLACE_CATEGORIES = 2

#: Characters beyond which a name is long.
LONG_NAME = 200


def edit_distance(a: Column, b: Column) -> Column:
    """Unit-cost insert/delete/substitute distance over characters."""
    return F.levenshtein(a, b)


def name_distance(a: Column, b: Column) -> Column:
    """Edit distance over the longer length; 1.0 when both names are empty."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(edit_distance(a, b) / longest)


def least_name_distance(a: Column, b: Column) -> Column:
    """What the name distance is at least, by the lengths alone."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(F.abs(F.length(a) - F.length(b)) / longest)


def is_long_name(name: Column) -> Column:
    return F.coalesce(F.length(name) > LONG_NAME, F.lit(False))


@functools.lru_cache(maxsize=1024)
def _places(name: str) -> dict[str, int]:
    """For each character of a name the places where it stands, as bits."""
    places = dict.fromkeys(name, 0)
    for i, c in enumerate(name):
        places[c] |= 1 << i
    return places


def count_edits(a: str, b: str) -> int:
    """The edit distance of two texts by bit vectors (Myers 1999, Hyyro 2003).

    A column of the distance table is held as two integers: the places where the distance
    grows by one from the field above, and those where it falls.
    """
    if a == b:
        return 0
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    places, every = _places(long), (1 << len(long)) - 1
    grows, falls = every, 0
    for c in short:
        equal = places.get(c, 0)
        level = (((equal & grows) + grows) ^ grows) | equal
        right_grows = ((falls | (every ^ (every & (level | grows)))) << 1) | 1
        right_falls = (grows & level) << 1
        either = equal | falls
        grows = (right_falls | (every ^ (every & (either | right_grows)))) & every
        falls = right_grows & either
    return len(short) + grows.bit_count() - falls.bit_count()


def long_name_distance(a: Column, b: Column) -> Column:
    """``name_distance`` of two long names."""
    # Declared as not deterministic so that a filter on the distance does not compute it once more.
    edits = F.udf(count_edits, "int", useArrow=False).asNondeterministic()
    return edits(a, b) / F.greatest(F.length(a), F.length(b))


def geo_distance(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Planar distance in raw degrees: no great circle, no wrap at 180."""
    dlat = lat_a - lat_b
    dlong = long_a - long_b
    return F.sqrt(dlat * dlat + dlong * dlong)


def rank_distance(a: Column, b: Column) -> Column:
    """Absolute star-rating difference, kept raw; null when either is null."""
    return F.abs(a - b)


def bucket_rank(rank_dist: Column) -> Column:
    """Opt-in whole category 0..5 for the rank distance."""
    return F.least(F.floor(rank_dist), F.lit(RANK_CATEGORIES - 1)).cast("double")
