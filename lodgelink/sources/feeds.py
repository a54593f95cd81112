"""Raw export lines: parsing, row numbering and quarantine.

Partner and training files are comma-separated with no quoting: a line is
split on every comma, empty fields are kept and fields past the expected count
are ignored. A line is valid when it has enough fields and its numeric fields
are numbers; invalid lines go to quarantine with a reason instead of failing
the job. Lines arrive as rows of ``feed_lines`` with their file and 1-based
line number, so a row's published id (the spreadsheet row it came from) is
``line_no + 1`` without any ordering pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTNER_FEEDS = ("partner1", "partner2")
TRAINING_FEED = "training"
LISTING_FIELDS = ("hotel_name", "country", "city_name", "rank", "lat", "long")
NUMERIC_POSITIONS = (3, 4, 5)

# A number: optional sign, digits with an optional point and fraction, and an
# optional exponent, once characters up to U+0020 are trimmed from both ends.
NUMBER_PATTERN = "^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _trim_controls(c: Column) -> Column:
    return F.regexp_replace(c, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def _is_number(c: Column) -> Column:
    return F.coalesce(_trim_controls(c).rlike(NUMBER_PATTERN), F.lit(False))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _check(fields: Column, width: int, numeric: tuple[int, ...]) -> Column:
    """'too_few_fields', 'bad_number' or null for a valid line."""
    numbers_ok = F.lit(True)
    for i in numeric:
        numbers_ok = numbers_ok & _is_number(F.get(fields, i))
    return (
        F.when(F.size(fields) < width, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
    )


def _listing_columns(fields: Column, offset: int, prefix: str = "") -> list[Column]:
    out = []
    for i, name in enumerate(LISTING_FIELDS):
        value = F.get(fields, offset + i)
        if i in NUMERIC_POSITIONS:
            value = _trim_controls(value).try_cast("double")
        out.append(value.alias(prefix + name))
    return out


def checked_partner_lines(lines: DataFrame) -> DataFrame:
    rows = lines.where(F.col("feed").isin(*PARTNER_FEEDS))
    fields = _fields(F.col("line"))
    return rows.select("line_id", "feed", "file_name", "line_no", "line",
                       fields.alias("_f"), _check(fields, 6, NUMERIC_POSITIONS).alias("reason"))


def checked_training_lines(lines: DataFrame) -> DataFrame:
    rows = lines.where((F.col("feed") == TRAINING_FEED) & (F.col("line_no") != 1))
    fields = _fields(F.col("line"))
    numeric = NUMERIC_POSITIONS + tuple(6 + i for i in NUMERIC_POSITIONS)
    return rows.select("line_id", "feed", "file_name", "line_no", "line",
                       fields.alias("_f"), _check(fields, 12, numeric).alias("reason"))


def read_listings(lines: DataFrame, with_line_id: bool = False) -> DataFrame:
    """Valid partner lines as typed listings with their published row id."""
    checked = checked_partner_lines(lines).where(F.col("reason").isNull())
    keep = ["line_id"] if with_line_id else []
    return checked.select(
        *keep, "feed", "file_name", (F.col("line_no") + 1).alias("row_id"), *_listing_columns(F.col("_f"), 0)
    )


def read_labeled_pairs(lines: DataFrame, with_line_id: bool = False) -> DataFrame:
    """Valid training lines (header line 1 of each file skipped) as matches."""
    checked = checked_training_lines(lines).where(F.col("reason").isNull())
    keep = ["line_id"] if with_line_id else []
    return checked.select(
        *keep, "file_name", "line_no", F.lit(1).alias("label"),
        *_listing_columns(F.col("_f"), 0, "a_"), *_listing_columns(F.col("_f"), 6, "b_"),
    )


QUARANTINE_COLUMNS = ("line_id", "feed", "file_name", "line_no", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines, text unchanged, with their reason."""
    cols = [*QUARANTINE_COLUMNS, "line"]
    bad_partner = checked_partner_lines(lines).where(F.col("reason").isNotNull()).select(*cols)
    bad_training = checked_training_lines(lines).where(F.col("reason").isNotNull()).select(*cols)
    return bad_partner.unionByName(bad_training)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with its reason; accepted rows and these cover all lines."""
    return rejected_lines(lines).select(*QUARANTINE_COLUMNS)


def write_quarantine(lines: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write rejected lines, unchanged, with their reason as a Parquet table."""
    rejected_lines(lines).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


def read_text_lines(spark, paths_by_feed: dict[str, str | list[str]]) -> DataFrame:
    """Raw export text files as ``line_id, feed, file_name, line_no, line`` rows.

    Lines are numbered from 1 in file order without funnelling a file through
    one task: each line is tagged with its file, the start of its file split
    and its position in the task, the tagged lines are written once, and a
    global range-sorted ordinal minus the file's first ordinal gives the line
    number. ``line_id`` is that global ordinal, unique across all files.
    """
    from lodgelink.operators.ordering import with_ordinal
    from lodgelink.workspace import stage

    parts = []
    for feed, paths in paths_by_feed.items():
        raw = spark.read.text(paths if isinstance(paths, list) else [paths])
        parts.append(raw.select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        ))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    tagged = stage(tagged, "text-lines")
    numbered = with_ordinal(tagged, ["file_path", "_block", "_pos"], "line_id")
    first = numbered.groupBy("file_path").agg(F.min("line_id").alias("_first"))
    return numbered.join(first, "file_path").select(
        "line_id", "feed", "file_name", (F.col("line_id") - F.col("_first") + 1).alias("line_no"), "line"
    )
