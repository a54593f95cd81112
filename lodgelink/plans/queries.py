"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``hotel_listings``, ``labelled_pairs``, ``feed_lines``, ``geocode_responses``,
``tree_nodes``, one Parquet file or folder each) and returns a DataFrame.
Jobs that write files (models, match files, quarantine, stream state) write
them to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions import distances
from lodgelink.functions import tree as trees
from lodgelink.operators import (
    candidates, cleaning, evaluation, geocode, history, matches, pairs, profile, versions,
)
from lodgelink.operators.ordering import with_ordinal
from lodgelink.plans import linking
from lodgelink.sources import feeds, tables
from lodgelink.streaming import listings as streams
from lodgelink.workspace import new_folder, stage


# Listing state -----------------------------------------------------------------

def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every partner listing after all delivered versions."""
    return versions.current_listings(tables.hotel_listings(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(current_listings(spark, tables_dir), "current-listings")


def listings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings as they stood on 2026-07-01 UTC from the versions that had arrived."""
    return versions.listings_as_of(tables.hotel_listings(spark, tables_dir))


def distinct_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.distinct_versions(tables.hotel_listings(spark, tables_dir))


def listing_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.listing_change_log(tables.hotel_listings(spark, tables_dir))


def late_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.late_listing_report(tables.hotel_listings(spark, tables_dir))


def listing_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.listing_quality_profile(current_listings(spark, tables_dir))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.invalid_coordinates(_current(spark, tables_dir))


def country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.country_variants(current_listings(spark, tables_dir))


def name_token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.name_token_frequencies(current_listings(spark, tables_dir))


# Cleaning -----------------------------------------------------------------------

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_listings(current_listings(spark, tables_dir))


def strip_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.strip_latin1_listings(current_listings(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.remove_stop_words_listings(current_listings(spark, tables_dir))


def remove_city_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.remove_city_tokens_listings(current_listings(spark, tables_dir))


def clean_listings_token_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_listings_token_mode(current_listings(spark, tables_dir))


def empty_clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.empty_clean_names(current_listings(spark, tables_dir))


def clean_labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_labelled_pairs(tables.labelled_pairs(spark, tables_dir))


def split_pair_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.split_pair_sides(tables.labelled_pairs(spark, tables_dir))


# Known matches and training data -------------------------------------------------

def _clean_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(clean_labelled_pairs(spark, tables_dir), "clean-pairs")


def index_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.index_pairs(_clean_pairs(spark, tables_dir))


def labelled_pair_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.labelled_pair_conflicts(tables.labelled_pairs(spark, tables_dir))


def negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.negative_pairs(_clean_pairs(spark, tables_dir))


def negative_pairs_fixed_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.negative_pairs(_clean_pairs(spark, tables_dir), fix_latitude=True)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives and same-country negatives with their distances.

    Pairs left out for a missing rank are written to a report folder.
    """
    clean = _clean_pairs(spark, tables_dir)
    pairs.pairs_left_out(clean).write.parquet(new_folder(spark, "left-out-pairs"))
    return pairs.training_set(clean)


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(pairs.training_set(_clean_pairs(spark, tables_dir)), "training-set")


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(evaluation.train_test_split(pairs.training_set(_clean_pairs(spark, tables_dir))), "training-split")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.train_test_split(pairs.training_set(_clean_pairs(spark, tables_dir)))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.class_balance(_training(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.feature_summary(_training(spark, tables_dir))


def bucket_rank_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = pairs.training_set(_clean_pairs(spark, tables_dir))
    return t.select("a_pair_id", "b_pair_id", "label", "name_dist", "geo_dist",
                    distances.bucket_rank(F.col("rank_dist")).alias("rank_cat"))


def name_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_labelled_pairs(spark, tables_dir)
    return c.select(
        "pair_id",
        distances.edit_distance(F.col("a_name"), F.col("b_name")).alias("edits"),
        distances.name_distance(F.col("a_name"), F.col("b_name")).alias("name_dist"),
    )


def geo_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = cleaning.one_per_pair(tables.labelled_pairs(spark, tables_dir))
    return p.select("pair_id", distances.geo_distance(F.col("a_lat"), F.col("a_long"), F.col("b_lat"), F.col("b_long")).alias("geo_dist"))


def rank_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = cleaning.one_per_pair(tables.labelled_pairs(spark, tables_dir))
    return p.select("pair_id", distances.rank_distance(F.col("a_rank"), F.col("b_rank")).alias("rank_dist"))


# Blocking and candidate features ---------------------------------------------------

def block_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.block_candidates(current_listings(spark, tables_dir))


def block_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.block_pair_counts(current_listings(spark, tables_dir))


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.candidate_features(current_listings(spark, tables_dir))


def city_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.city_distance(current_listings(spark, tables_dir))


def blocking_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of known matches whose two current listings share a country."""
    cur = current_listings(spark, tables_dir).select("listing_id", "country")
    p = cleaning.one_per_pair(tables.labelled_pairs(spark, tables_dir)).select("pair_id", "a_listing_id", "b_listing_id")
    joined = (
        p.join(cur.select(F.col("listing_id").alias("a_listing_id"), F.col("country").alias("ca")), "a_listing_id")
        .join(cur.select(F.col("listing_id").alias("b_listing_id"), F.col("country").alias("cb")), "b_listing_id")
    )
    same = F.col("ca").isNotNull() & (F.col("ca") == F.col("cb"))
    return joined.groupBy(F.col("ca").alias("country")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count(F.when(same, 1)).alias("same_block")
    ).withColumn("recall", F.col("same_block") / F.col("labelled"))


def city_blocking_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What blocking on country and city would save and lose against blocking on country."""
    return candidates.city_block_counts(current_listings(spark, tables_dir), tables.labelled_pairs(spark, tables_dir))


# The given tree ---------------------------------------------------------------------

def _tree(spark: SparkSession, tables_dir: str) -> trees.Tree:
    return trees.load_tree(tables.tree_nodes(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str, source: DataFrame) -> DataFrame:
    tree = _tree(spark, tables_dir)
    return source.withColumn("prediction", trees.predict(tree, candidates.feature_vector()))


def score_pairs_fixed_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir, _training(spark, tables_dir)).select("a_pair_id", "b_pair_id", "label", "prediction")


def _test_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir, _split(spark, tables_dir)).where(F.col("part") == "test")


def test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.error_summary(_test_scored(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_test_scored(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.pr_curve(_test_scored(spark, tables_dir))


def link_listings_normalised_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link with the given tree, blocking on the trimmed, lower-cased country.

    Country spellings that differ only in case or surrounding blanks ('Spain',
    'SPAIN', 'Spain ') then form one block, so their listings can match.
    """
    current = candidates.normalised_country(current_listings(spark, tables_dir))
    return candidates.link_with_tree(current, _tree(spark, tables_dir))


def matches_missed_by_blocking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs the given tree accepts although the partners give different or no countries."""
    return candidates.matches_across_countries(current_listings(spark, tables_dir), _tree(spark, tables_dir))


def match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which the given tree matched two listings, as versions arrived."""
    return history.match_history(tables.hotel_listings(spark, tables_dir), _tree(spark, tables_dir))


def _fixed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(candidates.link_with_tree(_current(spark, tables_dir), _tree(spark, tables_dir)), "matches")


def _fixed_matches_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(candidates.matches_with_features(_current(spark, tables_dir), _tree(spark, tables_dir)), "matches")


def match_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tree = _tree(spark, tables_dir)
    feats = candidates.feature_vector()
    return candidates.matches_with_features(current_listings(spark, tables_dir), tree).select(
        "id_a", "id_b", *distances.FEATURES,
        trees.leaf_id(tree, feats).alias("leaf_id"), trees.leaf_path(tree, feats).alias("path"),
    )


def sort_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ordinal(_fixed_matches(spark, tables_dir), ["id_a", "id_b"], "seq", start=1)


def best_match_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.best_match_per_listing(_fixed_matches_with_features(spark, tables_dir))


def mutual_best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.mutual_best_matches(_fixed_matches_with_features(spark, tables_dir))


def unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir)
    return matches.unmatched_listings(cur, stage(candidates.link_with_tree(cur, _tree(spark, tables_dir)), "matches"))


def dedupe_partner_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.partner_duplicates(current_listings(spark, tables_dir), _tree(spark, tables_dir))


def _clusters(cur: DataFrame, tree: trees.Tree) -> DataFrame:
    found = stage(candidates.link_with_tree(cur, tree), "matches")
    dupes = stage(matches.partner_duplicates(cur, tree), "duplicates")
    return matches.match_clusters(found, dupes)


def match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clusters(_current(spark, tables_dir), _tree(spark, tables_dir))


def match_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir)
    return matches.match_counts_by_country(cur, stage(candidates.link_with_tree(cur, _tree(spark, tables_dir)), "matches"))


def link_quality_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir)
    found = stage(candidates.link_with_tree(cur, _tree(spark, tables_dir)), "matches")
    return matches.link_quality_vs_labels(cur, found, tables.labelled_pairs(spark, tables_dir))


def hotel_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both partners' current listings merged into one row per hotel."""
    cur = _current(spark, tables_dir)
    return matches.hotel_directory(cur, _clusters(cur, _tree(spark, tables_dir)))


def refresh_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match table at 2026-10-01 UTC, refreshed with the versions that arrived since."""
    return linking.refresh_matches(tables.hotel_listings(spark, tables_dir), _tree(spark, tables_dir))


# Learned models --------------------------------------------------------------------

def fit_linker(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "fit-linker")
    result = linking.fit_linker(tables.labelled_pairs(spark, tables_dir), f"{run}/model", f"{run}/report")
    return result.summary


def fit_linker_with_place_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "fit-linker-places")
    result = linking.fit_linker(tables.labelled_pairs(spark, tables_dir), f"{run}/model", f"{run}/report",
                                responses=tables.geocode_responses(spark, tables_dir))
    return result.summary


def link_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linker on the known matches, then link the current listings with the saved model."""
    run = new_folder(spark, "link-listings")
    linking.fit_linker(tables.labelled_pairs(spark, tables_dir), f"{run}/model", f"{run}/report")
    return linking.link_listings(current_listings(spark, tables_dir), f"{run}/model", f"{run}/matches")


def learned_link_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the learned model's links with the known matches, per country."""
    cur = _current(spark, tables_dir)
    duplicates = stage(matches.partner_duplicates(cur, _tree(spark, tables_dir)), "duplicates")
    return matches.link_quality_by_country(cur, link_listings(spark, tables_dir), duplicates, tables.labelled_pairs(spark, tables_dir))


def link_listings_with_place_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "link-listings-places")
    responses = tables.geocode_responses(spark, tables_dir)
    linking.fit_linker(tables.labelled_pairs(spark, tables_dir), f"{run}/model", f"{run}/report", responses=responses)
    return linking.link_listings_with_places(current_listings(spark, tables_dir), responses, f"{run}/model", f"{run}/matches")


# Raw export files -------------------------------------------------------------------

def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_listings(tables.feed_lines(spark, tables_dir))


def read_labeled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_labeled_pairs(tables.feed_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines with their reason; also written to a quarantine table."""
    lines = tables.feed_lines(spark, tables_dir)
    path = new_folder(spark, "quarantine")
    feeds.write_quarantine(lines, path)
    return spark.read.parquet(path).select(*feeds.QUARANTINE_COLUMNS)


def link_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "link-feed-files")
    return linking.link_feed_files(tables.feed_lines(spark, tables_dir), _tree(spark, tables_dir),
                                   f"{run}/matches", f"{run}/quarantine")


def match_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.match_hotels(tables.feed_lines(spark, tables_dir), new_folder(spark, "match-hotels"))


# Geocoder ---------------------------------------------------------------------------

def parse_geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.parse_geocode_responses(tables.geocode_responses(spark, tables_dir)).drop("fetched_at", "first_middle")


def latest_geocode_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.latest_geocode_response(geocode.parse_geocode_responses(tables.geocode_responses(spark, tables_dir)))


def repair_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates from stored geocoder answers for current listings whose own are missing or cannot be right."""
    cur = _current(spark, tables_dir)
    invalid = stage(profile.invalid_coordinates(cur).select("listing_id", "partner", "problem"), "invalid-coordinates")
    return geocode.repair_coordinates(invalid, cur, tables.geocode_responses(spark, tables_dir))


def geocode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocode_keys(current_listings(spark, tables_dir))


def geocode_keys_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocode_keys_to_fetch(current_listings(spark, tables_dir), tables.geocode_responses(spark, tables_dir))


def geocode_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocode_status_summary(tables.geocode_responses(spark, tables_dir))


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocode_coverage(current_listings(spark, tables_dir), tables.geocode_responses(spark, tables_dir))


def place_agreement_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.place_agreement_by_country(_clean_pairs(spark, tables_dir), tables.geocode_responses(spark, tables_dir))


def same_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoder agreement for every candidate pair; places are looked up once per listing, before pairing."""
    keyed = geocode.listing_keys(candidates.linkable(current_listings(spark, tables_dir)), ["country"])
    placed = geocode.place_ids(keyed, tables.geocode_responses(spark, tables_dir))
    listings = stage(placed.select("listing_id", "partner", "country", F.col("first_place_id").alias("place")), "listing-places")
    found = candidates.candidate_pairs(listings)
    return found.select("id_a", "id_b", geocode.same_place(F.col("a_place"), F.col("b_place")).alias("same_place"))


# Streams ----------------------------------------------------------------------------

def _versions_schema(spark: SparkSession, tables_dir: str):
    return tables.hotel_listings(spark, tables_dir).schema


def _stream_source(tables_dir: str) -> str:
    # A one-character class turns the table path into a glob, which the file
    # stream source accepts for a single file as well as for a folder.
    path = tables.table_path(tables_dir, "hotel_listings")
    return path[:-1] + "[" + path[-1] + "]"


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "stream-current-listings")
    stream = streams.versions_stream(spark, _stream_source(tables_dir), _versions_schema(spark, tables_dir))
    streams.start_current_listings(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return streams.read_current_listings(spark, f"{run}/table")


def stream_link_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "stream-link-listings")
    stream = streams.versions_stream(spark, _stream_source(tables_dir), _versions_schema(spark, tables_dir))
    streams.start_link_listings(stream, _tree(spark, tables_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return streams.read_matches(spark, f"{run}/table")


def stream_daily_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_folder(spark, "stream-daily-counts")
    stream = streams.versions_stream(spark, _stream_source(tables_dir), _versions_schema(spark, tables_dir))
    streams.start_daily_export_counts(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return streams.read_daily_export_counts(spark, f"{run}/table")
