"""Hard negatives of anchor vectors, by exact integer inner products.

Anchors and candidates are dealt to a grid of tiles, and each cell of the grid is one
matrix product of whole numbers by Strassen's recursion. A cell keeps a short heap for
every anchor; heaps of the same anchor merge by keeping the best entries of both, so
only a few rows of each cell travel. The first pass finds an anchor's positives among
the rows of its own label. Their scores then bound the windows in which the second
pass, over the rows of other labels, looks for negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Anchors and candidates of one cell, on average.
TILE_ANCHORS, TILE_CANDIDATES = 1024, 4096

#: Matrices with a side this short are multiplied directly.
SHORTEST_SPLIT = 32


def _even(matrix: np.ndarray) -> np.ndarray:
    """The matrix with a zero row or column added where a side is odd."""
    rows, columns = (side % 2 for side in matrix.shape)
    return np.pad(matrix, ((0, rows), (0, columns))) if rows or columns else matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each row of ``left`` with each row of ``right``, as 64-bit integers.

    Sums in between may wrap around; a result that fits 64 bits is exact all the same.
    """
    shape = len(left), len(right)
    if min(*shape, left.shape[1]) <= SHORTEST_SPLIT:
        return left @ right.T
    left, right = _even(left), _even(right)
    (a, b), (c, d) = (np.hsplit(half, 2) for half in np.vsplit(left, 2))
    (e, f), (g, h) = (np.hsplit(half, 2) for half in np.vsplit(right, 2))
    both = inner_products(a + d, e + h)
    low = inner_products(c + d, e)
    high = inner_products(a, g - h)
    left_low = inner_products(d, f - e)
    left_high = inner_products(a + b, h)
    out = np.empty((len(left), len(right)), np.int64)
    top, bottom = np.vsplit(out, 2)
    top[:, : len(e)] = both + left_low - left_high + inner_products(b - d, f + h)
    top[:, len(e) :] = high + left_high
    bottom[:, : len(e)] = low + left_low
    bottom[:, len(e) :] = both - low + high + inner_products(c - a, e + g)
    return out[: shape[0], : shape[1]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.concatenate([c.flatten().to_numpy() for c in vectors.chunks])
    return matrix


def _scores(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    width = max(v.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for v in (anchors["of"], rows["vector"]))
    return inner_products(_matrix(anchors["of"], width), _matrix(rows["vector"], width))


def _ordered(scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of the wanted scores: by anchor, then from the best to the worst."""
    at, row = np.nonzero(wanted)
    order = np.lexsort((ids[row], -scores[at, row], at))
    return at[order], row[order]


def _positives(anchors: pa.Table, rows: pa.Table, keep: int) -> pa.Table:
    """The best ``keep`` rows of each anchor in one cell of a label, the anchor itself left out."""
    names = ["anchor", "id", "score"]
    if not len(anchors) or not len(rows):
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    of, ids = anchors["anchor"].to_numpy(), rows["id"].to_numpy()
    scores = _scores(anchors, rows)
    others = of[:, None] != ids
    last = max(0, len(ids) - keep - 1)  # one more, as the anchor may be among them
    at, row = _ordered(scores, others & (scores >= np.partition(scores, last, axis=1)[:, last, None]), ids)
    best = np.arange(len(at)) - np.searchsorted(at, at) < keep
    at, row = at[best], row[best]
    return pa.table([of[at], ids[row], scores[at, row]], names=names)


def _part(score: int, percent: int, up: bool = False) -> int:
    return -(-score * percent // 100) if up else score * percent // 100


def _negatives(anchors: pa.Table, rows: pa.Table, keep: int, window: tuple[int, int]) -> pa.Table:
    """The best ``keep`` rows of other labels in the window of each positive, in one cell."""
    found = []
    if len(anchors) and len(rows):
        ids, scores = rows["id"].to_numpy(), _scores(anchors, rows)
        labels = pa.chunked_array([*anchors["own"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode()
        codes = labels.indices.to_numpy()
        windows = [
            [(p["id"], p["score"], _part(p["score"], window[0], up=True), _part(p["score"], window[1])) for p in positives]
            for positives in anchors["positives"].to_pylist()
        ]
        least, most = (np.array([pick(w[i] for w in of) for of in windows])[:, None] for pick, i in ((min, 2), (max, 3)))
        other = codes[: len(anchors), None] != codes[len(anchors) :]
        at, row = _ordered(scores, other & (scores >= least) & (scores <= most), ids)
        starts = np.searchsorted(at, np.arange(len(anchors) + 1))
        for anchor, of, start, end in zip(anchors["anchor"].to_pylist(), windows, starts, starts[1:]):
            falling = -scores[at[start:end], row[start:end]]
            for positive, score, low, high in of:
                first = np.searchsorted(falling, -high)
                for i in range(first, min(first + keep, np.searchsorted(falling, -low, side="right"))):
                    found.append((anchor, positive, score, ids[row[start + i]], -falling[i]))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table([pa.array(list(c), pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5, names=names)


def _cells(anchors: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to the cells ``group, tile, side`` of a grid for each ``group`` they share."""
    count = F.count(F.lit(1))
    tiles = anchors.groupBy("group").agg(F.ceil(count / TILE_ANCHORS).alias("tiles"))
    sides = rows.groupBy("group").agg(F.ceil(count / TILE_CANDIDATES).alias("sides"))
    grid = stage(tiles.join(sides, "group"), "grid")
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    return (
        anchors.join(grid, "group").withColumns({"tile": own("anchor", "tiles"), "side": every("sides")}).drop("tiles", "sides"),
        rows.join(grid, "group").withColumns({"side": own("id", "sides"), "tile": every("tiles")}).drop("tiles", "sides"),
    )


def _best(found: DataFrame, keys: list[str], score: str, key: str, keep: int) -> DataFrame:
    """Merges the heaps of all cells: ``rank`` from 1 to ``keep``, equal scores by the smaller key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A vector's components count as ``floor(scale * x)``, a score is the inner product
    of two such vectors. ``anchor`` says which rows are anchors. Each anchor's
    positives are its ``positives`` best other rows of the same label; each positive's
    negatives are the ``negatives`` best rows of other labels whose score lies within
    ``window``, in percent of the positive's score. Equal scores go by the smaller key.

    The key is an integer. Rows with a null key, label, vector or component, or with a
    component that is not finite, take no part. Rows that repeat a key are one: that
    with the smallest label and vector. A shorter vector counts as ending in zeros.
    """
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * scale))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    single = usable.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"), anchor.alias("chosen"))).alias("row")
    )
    vectors = stage(single.select("id", "row.*"), "vectors")
    anchors = vectors.where("chosen").select(F.col("id").alias("anchor"), F.col("label").alias("own"), F.col("vector").alias("of"))

    left, right = _cells(anchors.withColumn("group", F.col("own")), vectors.withColumn("group", F.col("label")))
    cell = ["group", "tile", "side"]
    alike = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(
        lambda a, b: _positives(a, b, positives), "anchor long, id long, score long"
    )
    best = _best(alike, ["anchor"], "score", "id", positives)
    known = stage(best.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")

    left, right = _cells(anchors.join(known, "anchor").withColumn("group", F.lit(0)), vectors.withColumn("group", F.lit(0)))
    unlike = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(
        lambda a, b: _negatives(a, b, negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _best(unlike, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
