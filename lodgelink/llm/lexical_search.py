"""Ranked search of texts for the words of short items, in whole numbers.

The words of all items are dealt to owners, from the rarest to the most frequent, so
that each owner has about the same number of postings. A bundle of items carries a
sparse list of scores for each item through the owners, one after the other; each owner
adds what its words contribute. Bundles and postings meet in slices of the documents, so
no task holds all postings of a word or all scores of an item.

A document leaves an item's list once the words still to come cannot lift it to the
score that the best documents of its slice have already. That drops no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.llm.decontamination import words_of
from lodgelink.workspace import stage

#: Owners that a bundle passes, documents of a slice and items of a bundle, on average.
OWNERS, SLICE, BUNDLE = 4, 16_384, 1_000

_BUNDLE = "slice long, bundle long, item long, words array<struct<code:long,owner:int,most:long>>, ids array<long>, scores array<long>"
_LONGS = pa.list_(pa.int64())
_WORD = pa.struct([("code", pa.int64()), ("owner", pa.int32()), ("most", pa.int64())])
_SCHEMA = pa.schema(
    [("slice", pa.int64()), ("bundle", pa.int64()), ("item", pa.int64()), ("words", pa.list_(_WORD)), ("ids", _LONGS), ("scores", _LONGS)]
)


def _count_words(rows: DataFrame) -> DataFrame:
    """The other columns of ``rows`` with each distinct ``word`` of ``text`` and how often (``tf``) it has it.

    The word '' stands for all words of the text together.
    """
    others = [c for c in rows.columns if c != "text"]
    counted = rows.select(*others, F.create_map(F.lit(""), F.lit(0).cast("long")).alias("words"))
    words = pa.map_(pa.string(), pa.int64())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                of = words_of(text.as_py())
                found.append([(b"", len(of)), *Counter(of).items()])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, words)], names=[*others, "words"])

    return rows.mapInArrow(count, counted.schema).select(*others, F.explode("words").alias("word", "tf"))


def _postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, word, tf, n``: the wanted words of each document and, under '', its length ``n``; one document for each id."""
    rows = docs.where("id is not null").select("id", "text", F.xxhash64("text").alias("copy"), F.monotonically_increasing_id().alias("row"))
    found = _count_words(rows).join(wanted, "word", "left_semi")
    found = stage(found, "postings")
    documents = found.where("word = ''")
    chosen = documents.groupBy("id").agg(F.min(F.struct("copy", "row"))["row"].alias("chosen"), F.count(F.lit(1)).alias("rows"))
    others = documents.join(chosen.where("rows > 1"), "id").where("row != chosen").select("row")
    return found.join(stage(others, "repeated"), "row", "left_anti").select("id", "word", "tf")


def _owner(owner: int, keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with the bundles of one slice of documents: it adds the scores of its words."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundles) or not len(postings):
            return bundles.cast(_SCHEMA) if len(bundles) else _SCHEMA.empty_table()
        order = np.argsort(postings["code"].to_numpy(), kind="stable")
        codes, gains = (postings[c].to_numpy()[order] for c in ("code", "gain"))
        before = bundles["ids"].combine_chunks().flatten().to_numpy()
        ids, place = np.unique(np.concatenate([postings["id"].to_numpy()[order], before]), return_inverse=True)
        place = place[: len(codes)]
        lists = []
        for words, known, scores in zip(*(bundles[c].to_pylist() for c in ("words", "ids", "scores"))):
            total = np.zeros(len(ids), np.int64)
            total[np.searchsorted(ids, known)] = scores
            own = [w["code"] for w in words if w["owner"] == owner]
            for start, end in zip(np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")):
                total[place[start:end]] += gains[start:end]
            to_come = sum(w["most"] for w in words if w["owner"] > owner)
            there = np.flatnonzero(total)
            if len(there) > keep:
                there = there[total[there] + to_come >= np.partition(total[there], -keep)[-keep]]
            lists.append((ids[there], total[there]))
        columns = [pa.array([x[i] for x in lists], _LONGS) for i in (0, 1)]
        return pa.table([*bundles.columns[:4], *columns], names=_SCHEMA.names).cast(_SCHEMA)

    return add


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", keep: int = 10
) -> DataFrame:
    """``item, rank, id, score``: the ``keep`` documents with the highest scores above 0 for each item.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z lower-cased. A word weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where
    ``df`` of the ``N`` documents with words have it. A document of ``n`` words that has
    it ``tf`` times gains ``weight * (10^9 tf div (1000 tf + 8m))``, where ``m`` is ``10 +
    90nN div L`` and ``L`` is the number of all words. Equal scores go by the smaller key.

    Keys of documents are integers; a document without one takes no part. Rows that
    repeat a key are one document, that with the smallest hash of its text. The texts of
    rows that repeat an item's id, null included, are one item. Null and empty texts have
    no words; an item without words finds nothing.
    """
    asked = _count_words(items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text"))).where("word != ''")
    asked = stage(asked.select("item_id", "word").distinct(), "asked")
    wanted = asked.select("word").union(docs.sparkSession.sql("select ''")).distinct()
    found = _postings(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), stage(wanted, "wanted"))
    lengths = stage(found.where("word = ''").select("id", F.col("tf").alias("n")), "lengths")
    n_docs, n_words = lengths.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    slices = n_docs // SLICE + 1
    gain = F.expr(f"(1000000000 * tf) div (1000 * tf + 8 * (10 + (90 * n * {n_docs}L) div {max(1, n_words)}L))")
    gained = stage(
        found.where("word != ''").join(lengths, "id").select("word", "id", F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"), gain.alias("gain")),
        "gained",
    )
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    words = gained.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.max("gain").alias("most")).withColumn("weight", weight)
    words = stage(words.where("weight > 0").withColumn("code", F.monotonically_increasing_id()), "words")

    # By the number of binary digits of df, so that each owner has about the same number of postings.
    digits = F.length(F.bin("df"))
    sizes = sorted(map(tuple, words.groupBy(digits).agg(F.sum("df")).collect()))  # at most 63 rows
    total, done, owners = sum(n for _, n in sizes), 0, F.lit(0)
    for digit, n in sizes:
        owners = F.when(digits >= digit, done * OWNERS // total).otherwise(owners)
        done += n
    words = words.select("word", "code", "weight", (F.col("most") * F.col("weight")).alias("most"), owners.alias("owner"))

    numbered = stage(asked.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    n_bundles = numbered.count() // BUNDLE + 1
    of = asked.join(words, "word").groupBy("item_id").agg(F.collect_list(F.struct("code", "owner", "most")).alias("words"))
    none = F.array().cast("array<long>")
    bundles = numbered.join(of, numbered["item_id"].eqNullSafe(of["item_id"])).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1))).alias("slice"),
        F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle"), "item", "words", none.alias("ids"), none.alias("scores"),
    )
    added = gained.join(words, "word").select(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1))).alias("bundle"), "owner", "code", "id",
        (F.col("gain") * F.col("weight")).alias("gain"),
    )
    cell = ["slice", "bundle"]
    for owner in range(OWNERS):
        own = added.where(F.col("owner") == owner).select(*(F.col(c).alias(c) for c in (*cell, "code", "id", "gain")))
        bundles = bundles.groupBy(cell).cogroup(own.groupBy(cell)).applyInArrow(_owner(owner, keep), _BUNDLE)
    scored = bundles.select("item", F.explode(F.arrays_zip("ids", "scores")).alias("of")).select("item", "of.ids", "of.scores")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.join(numbered, "item").select(
        F.col("item_id").alias("item"), "rank", F.col("ids").alias("id"), F.col("scores").alias("score")
    )


BEST_DOCUMENTS = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM documents
),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
counts AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM benchmark
),
postings AS (SELECT word, doc_id, count(*) AS tf FROM words WHERE word IN (SELECT word FROM asked) GROUP BY ALL),
weights AS (
    SELECT word, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, counts GROUP BY word
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * docs) // counts.words))))::BIGINT AS score
    FROM asked JOIN postings USING (word) JOIN weights USING (word) JOIN lengths USING (doc_id), counts
    GROUP BY ALL
)
WHERE score > 0
QUALIFY rank <= 10
"""
