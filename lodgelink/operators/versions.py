"""Listing versions: from delivered rows to the current state of each listing.

Partners deliver versions of their listings over time; rows repeat, arrive late
and may be tombstones. Every job here reduces versions with hash aggregations,
which combine map-side, so a listing with very many versions is folded in
parallel before any shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_FIELDS = ("partner", "hotel_name", "country", "city_name", "rank", "lat", "long")
CURRENT_COLUMNS = ("listing_id",) + LISTING_FIELDS + ("exported_at",)
VERSION_COLUMNS = ("listing_id",) + LISTING_FIELDS + ("exported_at", "ingested_at", "deleted")

# Default moments for point-in-time reconstruction and incremental refresh.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_CUTOFF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


# Versions are ordered by export time, then arrival time; versions that tie on
# both are ordered by their content, so every run (batch or streaming) keeps
# the same one.
VERSION_ORDER = ("exported_at", "ingested_at", "deleted") + LISTING_FIELDS


def version_order() -> Column:
    return F.struct(*VERSION_ORDER)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Latest version of every listing, tombstones included.

    Latest means greatest ``exported_at``, then greatest ``ingested_at``. The
    result is the listing table after upserting every version in any order, so
    it is also the state that incremental jobs merge new versions into.
    """
    cols = [c for c in VERSION_COLUMNS if c != "listing_id"]
    latest = F.max_by(F.struct(*cols), version_order())
    return (
        versions.groupBy("listing_id")
        .agg(latest.alias("v"))
        .select("listing_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def live(state: DataFrame) -> DataFrame:
    """Drop listings whose latest version is a tombstone."""
    return state.where(~F.col("deleted")).select(*CURRENT_COLUMNS)


def current_listings(versions: DataFrame) -> DataFrame:
    """Current state of each listing: upsert every version, apply deletions."""
    return live(latest_versions(versions))


def listings_as_of(versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Listings as they stood at ``as_of``, from the versions that had arrived."""
    return current_listings(versions.where(F.col("ingested_at") <= F.lit(as_of)))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per version: copies that differ only in arrival time collapse.

    The earliest ``ingested_at`` among the copies is kept.
    """
    keys = [c for c in VERSION_COLUMNS if c != "ingested_at"]
    return versions.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at")).select(*VERSION_COLUMNS)


def _as_text(c: Column, dtype: str) -> Column:
    """The value as text; doubles in their shortest decimal form, without an exponent where 38 digits suffice."""
    plain = c.cast("string")
    if dtype != "double":
        return plain
    digits = F.regexp_replace(c.try_cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(plain.contains("E") & (digits.try_cast("double") == c), digits).otherwise(plain)


def listing_change_log(versions: DataFrame) -> DataFrame:
    """Field changes between consecutive versions of every listing.

    Values are rendered as text (doubles in their shortest round-trip form,
    booleans as true/false); a null differs from a value, two nulls are equal.

    Consecutive versions are found without a window per listing: the distinct
    versions are range-sorted by listing and version order and numbered
    globally, then each version is joined to the one numbered just before it.
    The join key (listing, number) is unique, so a listing with a very large
    number of versions is spread over many tasks.
    """
    from lodgelink.operators.ordering import with_ordinal

    fields = [("hotel_name", "string"), ("country", "string"), ("city_name", "string"),
              ("rank", "double"), ("lat", "double"), ("long", "double"), ("deleted", "boolean")]
    names = [f for f, _ in fields]
    numbered = with_ordinal(distinct_versions(versions).select("listing_id", *VERSION_ORDER),
                            ["listing_id", *VERSION_ORDER], "_seq")
    later = numbered.select("listing_id", "exported_at", "_seq", *names)
    earlier = numbered.select(
        F.col("listing_id").alias("_pid"), (F.col("_seq") + 1).alias("_next"),
        F.struct(*names).alias("prev"),
    )
    pairs = later.join(earlier, (F.col("listing_id") == F.col("_pid")) & (F.col("_seq") == F.col("_next")))
    changes = F.array(*[
        F.when(
            ~F.col(f"prev.{f}").eqNullSafe(F.col(f)),
            F.struct(F.lit(f).alias("field"),
                     _as_text(F.col(f"prev.{f}"), t).alias("old_value"),
                     _as_text(F.col(f), t).alias("new_value")),
        )
        for f, t in fields
    ])
    return (
        pairs.select("listing_id", "exported_at", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
        .select("listing_id", "exported_at", "c.field", "c.old_value", "c.new_value")
    )


def late_listing_report(versions: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Versions that arrived more than a day after export, per partner and UTC day."""
    rows = versions.dropDuplicates()
    delay = (F.unix_micros("ingested_at") - F.unix_micros("exported_at")) / F.lit(float(_MICROS_PER_HOUR))
    late = delay > F.lit(late_after_hours)
    return (
        rows.select("partner", utc_date(F.col("exported_at")).alias("export_day"), delay.alias("delay"), late.alias("late"))
        .groupBy("partner", "export_day")
        .agg(
            F.count(F.when(F.col("late"), 1)).alias("late_rows"),
            F.count(F.lit(1)).alias("all_rows"),
            F.max(F.when(F.col("late"), F.col("delay"))).alias("max_delay_hours"),
        )
        .where(F.col("late_rows") > 0)
    )
