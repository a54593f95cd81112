"""End-to-end linking jobs.

* ``fit_linker``: known matches -> training set -> 70/30 split -> tree ->
  evaluation; the model is saved to a caller-given path.
* ``link_listings``: current listings + saved model -> match files.
* ``link_feed_files``: raw partner export lines + tree -> match files keyed by
  file and spreadsheet row.
* ``match_hotels``: the whole batch job over raw export lines: train on the
  training files, evaluate, save, reload, and link the partner files.
* ``refresh_matches``: bring a stored match table up to date with listing
  versions that arrived after the last run, relinking only what changed.

Outputs are written to shared storage and the returned DataFrames read them
back, so consuming a result never re-runs the pairing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions import distances
from lodgelink.functions import tree as trees
from lodgelink.operators import candidates, evaluation, geocode, learning, pairs, versions
from lodgelink.operators.cleaning import clean_labelled_pairs
from lodgelink.sources import feeds, sinks
from lodgelink.workspace import stage

SUMMARY_COLUMNS = ("train_pairs", "test_pairs", "positives", "negatives", "test_error")


@dataclass
class FitResult:
    model_path: str
    summary: DataFrame
    pr_points: DataFrame
    split: DataFrame


def _summary(split: DataFrame, prediction: str = "prediction") -> DataFrame:
    test = F.col("part") == "test"
    wrong = F.col("label").cast("double") != F.col(prediction)
    return split.agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("train_pairs"),
        F.count(F.when(test, 1)).alias("test_pairs"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("label") == 0, 1)).alias("negatives"),
        F.count(F.when(test & wrong, 1)).alias("_errors"),
    ).select(
        "train_pairs", "test_pairs", "positives", "negatives",
        F.when(F.col("test_pairs") > 0, F.col("_errors") / F.col("test_pairs")).alias("test_error"),
    )


def with_place_feature(training: DataFrame, clean: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``same_place`` to training rows from the geocoder answers of both sides."""
    places = geocode.pair_places(clean, responses)
    a = places.select(F.col("pair_id").alias("a_pair_id"), "a_place")
    b = places.select(F.col("pair_id").alias("b_pair_id"), "b_place")
    return (
        training.join(a, "a_pair_id", "left").join(b, "b_pair_id", "left")
        .withColumn("same_place", geocode.same_place(F.col("a_place"), F.col("b_place")).cast("double"))
        .drop("a_place", "b_place")
    )


def fit_from_clean_pairs(
    clean: DataFrame,
    model_path: str,
    report_path: str,
    overwrite: bool = False,
    seed: int = evaluation.DEFAULT_SEED,
    responses: DataFrame | None = None,
) -> FitResult:
    spark = clean.sparkSession
    features: Sequence[str] = distances.FEATURES
    training = pairs.training_set(clean)
    if responses is not None:
        training = with_place_feature(training, clean, responses)
        features = distances.PLACE_FEATURES
    split = stage(evaluation.train_test_split(training, seed), "training-split")
    model = learning.fit_tree(split.where(F.col("part") == "train"), features, seed=seed)
    learning.save_model(model, model_path, overwrite)
    tree = learning.saved_tree(spark, model_path)
    scored = split.withColumn("prediction", trees.predict(tree, [F.col(f) for f in features]))
    points = evaluation.pr_curve(scored.where(F.col("part") == "test"))
    points.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{report_path}/pr_curve")
    summary = _summary(scored)
    summary.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{report_path}/summary")
    pairs.pairs_left_out(clean).write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{report_path}/left_out")
    return FitResult(
        model_path,
        spark.read.parquet(f"{report_path}/summary"),
        spark.read.parquet(f"{report_path}/pr_curve"),
        split,
    )


def fit_linker(labelled: DataFrame, model_path: str, report_path: str, overwrite: bool = False,
               seed: int = evaluation.DEFAULT_SEED, responses: DataFrame | None = None) -> FitResult:
    """Train the match classifier from known matches and save it to ``model_path``.

    The test part's precision-recall points, the summary and the pairs left
    out for a missing rank are written under ``report_path``. Pass
    ``responses`` (stored geocoder answers) to add ``same_place`` as a fourth
    feature.
    """
    return fit_from_clean_pairs(clean_labelled_pairs(labelled), model_path, report_path, overwrite, seed, responses)


def link_listings(listings: DataFrame, model_path: str, out_path: str, overwrite: bool = False) -> DataFrame:
    """Match every same-country p1 x p2 pair with a saved model; write ``id_a,id_b`` lines."""
    spark = listings.sparkSession
    tree = learning.saved_tree(spark, model_path)
    matches = candidates.link_with_tree(listings, tree)
    sinks.write_matches(matches, out_path, overwrite=overwrite)
    return read_matches(spark, out_path)


def link_listings_with_places(listings: DataFrame, responses: DataFrame, model_path: str, out_path: str,
                              overwrite: bool = False) -> DataFrame:
    """Link with the four-feature model: geocoder agreement rides along each side."""
    spark = listings.sparkSession
    tree = learning.saved_tree(spark, model_path)
    keyed = geocode.place_ids(geocode.listing_keys(listings).select("listing_id", "address_key"), responses)
    with_place = listings.join(keyed.select("listing_id", F.col("first_place_id").alias("place")), "listing_id", "left")
    prepared = candidates.prepared_listings(with_place, extra=["place"])
    a, b = candidates.partner_sides(prepared)
    same_place = geocode.same_place(F.col("a_place"), F.col("b_place")).cast("double")
    predicted = candidates.accepted_pairs(a, b, tree, more={"same_place": same_place})
    sinks.write_matches(predicted.select("id_a", "id_b"), out_path, overwrite=overwrite)
    return read_matches(spark, out_path)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id_a bigint, id_b bigint").csv(path)


FEED_MATCH_COLUMNS = ("file_a", "id_a", "file_b", "id_b")


def _feed_sides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = feeds.read_listings(lines)
    prepared = stage(candidates.cleaned_side(rows, ["feed", "file_name", "row_id"]), "prepared-feed")
    a = candidates.prefixed(prepared.where(F.col("feed") == feeds.PARTNER_FEEDS[0]).drop("feed"), "a")
    b = candidates.prefixed(prepared.where(F.col("feed") == feeds.PARTNER_FEEDS[1]).drop("feed"), "b")
    return a, b


def feed_matches(lines: DataFrame, tree: trees.Tree) -> DataFrame:
    """Partner-1 x partner-2 export rows with equal raw country that the tree accepts."""
    a, b = _feed_sides(lines)
    ids = ["a_file_name", "a_row_id"], ["b_file_name", "b_row_id"]
    return candidates.accepted_pairs(a, b, tree, ids=ids).select(
        F.col("a_file_name").alias("file_a"), F.col("a_row_id").alias("id_a"),
        F.col("b_file_name").alias("file_b"), F.col("b_row_id").alias("id_b"),
    )


def read_feed_matches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file_a string, id_a bigint, file_b string, id_b bigint").csv(path)


def link_feed_files(lines: DataFrame, tree: trees.Tree, out_path: str, quarantine_path: str,
                    overwrite: bool = False) -> DataFrame:
    """Link raw partner export files with a tree; invalid lines go to quarantine."""
    feeds.write_quarantine(lines, quarantine_path, overwrite)
    sinks.write_matches(feed_matches(lines, tree), out_path, FEED_MATCH_COLUMNS, overwrite=overwrite)
    return read_feed_matches(lines.sparkSession, out_path)


def match_hotels(lines: DataFrame, run_path: str, overwrite: bool = False, seed: int = evaluation.DEFAULT_SEED) -> DataFrame:
    """Train on the training files, evaluate, save, reload, link the partner files.

    Under ``run_path``: ``quarantine`` (rejected lines), ``model``, ``report``
    (test error and precision-recall points) and ``matches`` (text lines
    ``file_a,id_a,file_b,id_b``).
    """
    spark = lines.sparkSession
    feeds.write_quarantine(lines, f"{run_path}/quarantine", overwrite)
    training_rows = feeds.read_labeled_pairs(lines, with_line_id=True).withColumnRenamed("line_id", "pair_id")
    fit_from_clean_pairs(clean_labelled_pairs(training_rows), f"{run_path}/model", f"{run_path}/report", overwrite, seed)
    reloaded = learning.load_model(f"{run_path}/model")
    tree = learning.saved_tree(spark, f"{run_path}/model")
    if reloaded.depth != max(tree.depth_of().values()):
        raise RuntimeError("reloaded model does not match its saved node table")
    sinks.write_matches(feed_matches(lines, tree), f"{run_path}/matches", FEED_MATCH_COLUMNS, overwrite=overwrite)
    return read_feed_matches(spark, f"{run_path}/matches")


def relink_changed(current: DataFrame, changed_ids: DataFrame, tree: trees.Tree) -> DataFrame:
    """Matches of the changed listings against the current listings of the other partner.

    ``changed_ids`` holds ``listing_id`` of listings whose state changed or
    vanished. Pairs with both sides changed come out once.
    """
    ids = changed_ids.select("listing_id").distinct()
    # Pairs only form within a country, so only the countries the changed
    # listings are in now need preparing; the rest of the table is not read twice.
    countries = current.join(ids, "listing_id", "left_semi").select("country").where(F.col("country").isNotNull()).distinct()
    prepared = candidates.prepared_listings(current.join(countries, "country", "left_semi"))
    flagged = prepared.join(ids.withColumn("changed", F.lit(True)), "listing_id", "left")
    flagged = flagged.withColumn("changed", F.coalesce("changed", F.lit(False)))
    a_all, b_all = candidates.partner_sides(flagged)
    a_changed = a_all.where(F.col("a_changed"))
    a_kept = a_all.where(~F.col("a_changed"))
    b_changed = b_all.where(F.col("b_changed"))
    one = candidates.accepted_pairs(a_changed, b_all, tree).select("id_a", "id_b")
    return one.unionByName(candidates.accepted_pairs(a_kept, b_changed, tree).select("id_a", "id_b"))


def changed_listing_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings whose current row differs (null-safe), appeared or vanished."""
    cols = [c for c in versions.CURRENT_COLUMNS if c != "listing_id"]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    joined = before.alias("o").join(after.alias("n"), F.col("o.listing_id") == F.col("n.listing_id"), "full")
    return joined.where(~same).select(F.coalesce(F.col("o.listing_id"), F.col("n.listing_id")).alias("listing_id"))


def refresh_matches(listing_versions: DataFrame, tree: trees.Tree, cutoff: dt.datetime = versions.DEFAULT_CUTOFF,
                    stored: DataFrame | None = None, work_path: str | None = None) -> DataFrame:
    """Merge versions that arrived after ``cutoff`` into the match table built at ``cutoff``.

    The stored state is the latest version per listing (tombstones kept) at
    the cut-off. Only versions with ``ingested_at > cutoff`` are read next;
    listings they touch are upserted, and those whose current row changed or
    vanished lose their matches and are relinked against the current listings
    of the other partner. Matches of untouched listings are kept as stored.
    """
    spark = listing_versions.sparkSession
    ts = F.lit(cutoff)
    state = stage(versions.latest_versions(listing_versions.where(F.col("ingested_at") <= ts)), "listing-state")
    before = versions.live(state)
    if stored is None:
        stored = stage(candidates.link_with_tree(before, tree), "stored-matches")
    arrived = listing_versions.where(F.col("ingested_at") > ts).select(*versions.VERSION_COLUMNS)
    touched = arrived.select("listing_id").distinct()
    merged_touched = versions.latest_versions(
        state.join(touched, "listing_id", "left_semi").select(*versions.VERSION_COLUMNS).unionByName(arrived)
    )
    new_state = stage(state.join(touched, "listing_id", "left_anti").unionByName(merged_touched), "listing-state")
    after = versions.live(new_state)
    changed = stage(
        changed_listing_ids(
            before.join(touched, "listing_id", "left_semi"), after.join(touched, "listing_id", "left_semi")
        ),
        "changed-listings",
    )
    kept = stored.join(changed.withColumnRenamed("listing_id", "id_a"), "id_a", "left_anti").join(
        changed.withColumnRenamed("listing_id", "id_b"), "id_b", "left_anti"
    )
    return kept.select("id_a", "id_b").unionByName(relink_changed(after, changed, tree))
