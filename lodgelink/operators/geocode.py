"""Geocoder enrichment from stored responses.

Calling a geocoder per pair does not scale, so the linker works from a table
of stored answers ``(response_id, address_key, body, fetched_at)``. Bodies are
decoded strictly: one result missing a required field voids the whole
response. One answer is chosen per lookup key, and each listing (not each
pair) is joined to it once, so the pair feature ``same_place`` costs one
comparison of two strings carried through blocking.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.functions import text
from lodgelink.workspace import stage

_NUMBERS = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _part(value: Column, path: str) -> Column:
    """The part of a parsed value at a path; null if there is none."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def _has(value: Column, *paths: str, kind: str = "^STRING$") -> Column:
    """Whether the parts at all the paths are of one JSON type; a JSON null is of none."""
    checks = [F.coalesce(F.schema_of_variant(_part(value, path)).rlike(kind), F.lit(False)) for path in paths]
    return reduce(and_, checks)


def _all(value: Column, path: str, check: Callable[[Column], Column]) -> Column:
    """Whether there is an array at the path whose every element passes the check."""
    return F.coalesce(F.forall(F.try_variant_get(value, f"$.{path}", "array<variant>"), check), F.lit(False))


def _strings(value: Column, path: str = "types") -> Column:
    return _all(value, path, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)))


def _box(value: Column, path: str) -> Column:
    return _has(value, *(f"{path}.{corner}.{c}" for corner in ("northeast", "southwest") for c in ("lat", "lng")), kind=_NUMBERS)


def _result_ok(result: Column) -> Column:
    bounds = F.schema_of_variant(_part(result, "geometry.bounds"))
    return (
        _has(result, "formatted_address", "place_id", "geometry.location_type")
        & _has(result, "partial_match", kind="^BOOLEAN$")
        & _strings(result)
        & _all(result, "address_components", lambda c: _has(c, "long_name", "short_name") & _strings(c))
        & _box(result, "geometry.viewport")
        & (F.coalesce(bounds == "VOID", F.lit(True)) | _box(result, "geometry.bounds"))
    )


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """``response_id, address_key, valid, status, n_results, first_place_id, first_partial_match, first_middle``.

    Malformed or truncated JSON, a null or empty body, a missing ``status`` or
    ``results``, and any result in which a required field is missing or of another type
    make the response invalid, and then every decoded column is null. Fields that are not
    required may hold anything. ``first_middle`` is the middle of the first result's
    viewport as ``lat, long`` in degrees.
    """
    # The member after the body shows that the body is one whole value with nothing behind it.
    parsed = responses.select(
        "response_id", "address_key", "fetched_at",
        F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit(',"whole":true}'))).alias("d"),
    )
    body = F.col("d")
    valid = (
        _has(body, "whole", kind="^BOOLEAN$") & _has(body, "body", kind="^OBJECT")
        & _has(body, "body.status") & _all(body, "body.results", _result_ok)
    )
    checked = parsed.withColumn("valid", valid)
    of = lambda path, kind: F.when(F.col("valid"), F.try_variant_get(body, f"$.body.{path}", kind))
    corner = lambda name, axis: of(f"results[0].geometry.viewport.{name}.{axis}", "double")
    lat, long = ((corner("northeast", axis) + corner("southwest", axis)) / 2 for axis in ("lat", "lng"))
    return checked.select(
        "response_id", "address_key", "fetched_at", "valid",
        of("status", "string").alias("status"),
        F.size(of("results", "array<variant>")).cast("int").alias("n_results"),
        of("results[0].place_id", "string").alias("first_place_id"),
        of("results[0].partial_match", "boolean").alias("first_partial_match"),
        F.when(lat.isNotNull(), F.struct(lat.alias("lat"), long.alias("long"))).alias("first_middle"),
    )


def latest_geocode_response(parsed: DataFrame, columns: Sequence[str] = ("response_id", "valid", "first_place_id")) -> DataFrame:
    """``columns`` of one answer per key: the newest valid one, else the newest of any.

    A map-side-combined aggregation, so a key fetched very often is reduced in
    parallel before the shuffle.
    """
    order = F.struct("valid", "fetched_at", "response_id")
    chosen = F.max_by(F.struct(*columns), order)
    return parsed.groupBy("address_key").agg(chosen.alias("c")).select("address_key", *(f"c.{c}" for c in columns))


def repair_coordinates(invalid: DataFrame, listings: DataFrame, responses: DataFrame) -> DataFrame:
    """``listing_id, partner, problem, lat, long``: where the geocoder puts the listings whose coordinates cannot be right.

    ``invalid`` holds the first three columns. The place is the middle of the first
    result's viewport in the answer chosen for the listing's key; both numbers are null
    when there is no answer with a result.
    """
    keys = listing_keys(listings.join(invalid.select("listing_id"), "listing_id", "left_semi")).select("listing_id", "address_key")
    found = stage(latest_geocode_response(parse_geocode_responses(responses), ["first_middle"]).where("first_middle is not null"), "middles")
    return invalid.join(keys, "listing_id", "left").join(found, "address_key", "left").select(
        "listing_id", "partner", "problem", "first_middle.lat", "first_middle.long"
    )


def listing_keys(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``listing_id, partner``, the columns ``keep`` and ``address_key`` per listing."""
    name = text.clean_name(F.col("hotel_name"), F.col("city_name"))
    return listings.select("listing_id", "partner", *keep, text.geocode_key(name, text.clean_city(F.col("city_name"))).alias("address_key"))


def geocode_keys(listings: DataFrame) -> DataFrame:
    return listing_keys(listings).groupBy("address_key").agg(F.count(F.lit(1)).alias("listings"))


def geocode_keys_to_fetch(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys of current listings with no valid stored response, and tries so far."""
    per_key = parse_geocode_responses(responses).groupBy("address_key").agg(
        F.count(F.lit(1)).alias("tried"), F.max(F.col("valid").cast("int")).alias("covered")
    )
    return (
        geocode_keys(listings).join(per_key, "address_key", "left")
        .where(F.coalesce(F.col("covered"), F.lit(0)) == 0)
        .select("address_key", "listings", F.coalesce("tried", F.lit(0)).cast("bigint").alias("tried"))
    )


def chosen_places(responses: DataFrame) -> DataFrame:
    """``address_key, first_place_id``, written, so that Spark can split a join on a key that very many listings share."""
    chosen = latest_geocode_response(parse_geocode_responses(responses))
    return stage(chosen.select("address_key", "first_place_id"), "places")


def place_ids(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the chosen first place id to rows with an ``address_key``."""
    chosen = chosen_places(responses)
    return keys.join(chosen, "address_key", "left")


def same_place(a_place: Column, b_place: Column) -> Column:
    """1 when both sides resolved to the same place id, else 0, never null."""
    return F.coalesce((a_place == b_place).cast("int"), F.lit(0))


def geocode_status_summary(responses: DataFrame) -> DataFrame:
    parsed = parse_geocode_responses(responses)
    outcome = F.when(F.col("valid"), F.col("status")).otherwise(F.lit("invalid"))
    return parsed.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("address_key").alias("keys"),
        F.count(F.when(F.col("valid") & (F.col("n_results") > 0), 1)).alias("with_results"),
    )


def geocode_coverage(listings: DataFrame, responses: DataFrame) -> DataFrame:
    keyed = place_ids(listing_keys(listings), responses)
    return keyed.groupBy("partner").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("first_place_id").alias("resolved"),
    ).withColumn("share", F.col("resolved") / F.col("listings"))


def pair_side_keys(clean_pairs: DataFrame) -> DataFrame:
    """Per labelled pair, the lookup key of each side from its cleaned fields."""
    return clean_pairs.select(
        "pair_id", "a_country",
        text.geocode_key(F.col("a_name"), F.col("a_city")).alias("a_key"),
        text.geocode_key(F.col("b_name"), F.col("b_city")).alias("b_key"),
    )


def pair_places(clean_pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """``pair_id, a_country, a_place, b_place`` for every labelled pair."""
    chosen = chosen_places(responses)
    keys = pair_side_keys(clean_pairs)
    a = chosen.select(F.col("address_key").alias("a_key"), F.col("first_place_id").alias("a_place"))
    b = chosen.select(F.col("address_key").alias("b_key"), F.col("first_place_id").alias("b_place"))
    return keys.join(a, "a_key", "left").join(b, "b_key", "left").select("pair_id", "a_country", "a_place", "b_place")


def place_agreement_by_country(clean_pairs: DataFrame, responses: DataFrame) -> DataFrame:
    places = pair_places(clean_pairs, responses)
    both = F.col("a_place").isNotNull() & F.col("b_place").isNotNull()
    return places.groupBy(F.col("a_country").alias("country")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(both, 1)).alias("both_resolved"),
        F.count(F.when(both & (F.col("a_place") == F.col("b_place")), 1)).alias("agree"),
    ).withColumn(
        "agree_share", F.when(F.col("both_resolved") > 0, F.col("agree") / F.col("both_resolved"))
    )
