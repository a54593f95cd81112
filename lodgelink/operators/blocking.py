"""Blocking: every pair of rows from two tables that share a block key.

The output of a block is the product of its two sides, so one hot key (one
country may hold a third of all listings) would put most of the work of the
whole job into one task. The join here spreads every block over a grid of
cells sized by the number of pairs it will produce:

* per key, ``n_a`` and ``n_b`` are counted (a partial aggregation);
* a block with ``n_a * n_b`` pairs gets about ``n_a * n_b / pairs_per_cell``
  cells arranged as ``k_a x k_b``; a side-a row falls in row ``hash(id) % k_a``
  and is copied to its ``k_b`` cells, a side-b row likewise, so every pair
  meets in exactly one cell and every cell holds about ``pairs_per_cell``
  pairs;
* small blocks have a single cell and are not copied at all.

The join is then an equi-join on ``(key, cell)``. Both sides are hash
partitioned on those columns, so the join reuses that partitioning without
another shuffle and the pair-producing work is spread evenly. The number of
partitions follows the cluster's cores, not the pairs, and a cell holds at
least a quarter of a partition's share of all pairs. So fewer than four blocks a
partition need more than one cell, and their sizes are small enough to
broadcast however large the tables are. Rows with a null key join nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.workspace import stage

DEFAULT_PAIRS_PER_CELL = 250_000
DEFAULT_PAIRS_PER_PARTITION = 1_000_000
ROWS_PER_PARTITION = 1_000_000
# Partitions per core, at most, and cells in a partition's share of the pairs.
MAX_PARTITIONS_PER_CORE = 16
CELLS_PER_PARTITION = 4


def block_sizes(a: DataFrame, a_key: str, b: DataFrame, b_key: str) -> DataFrame:
    """Per non-null key: ``key, n_a, n_b, pairs``; keys present on either side."""
    na = a.where(F.col(a_key).isNotNull()).groupBy(F.col(a_key).alias("key")).agg(F.count(F.lit(1)).alias("n_a"))
    nb = b.where(F.col(b_key).isNotNull()).groupBy(F.col(b_key).alias("key")).agg(F.count(F.lit(1)).alias("n_b"))
    return (
        na.join(nb, "key", "full")
        .select("key", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"))
        .withColumn("pairs", F.col("n_a") * F.col("n_b"))
    )


def _grid(sizes: DataFrame, pairs_per_cell: int, square: bool) -> DataFrame:
    cells = F.greatest(F.lit(1), F.ceil(F.col("pairs") / F.lit(float(pairs_per_cell))))
    k_a = F.greatest(F.lit(1), F.least(F.col("n_a"), F.ceil(F.sqrt(cells)))).cast("int")
    grid = sizes.where(F.col("pairs") > 0).select("key", cells.alias("cells"), "n_a", "n_b", k_a.alias("k_a"))
    k_b = F.greatest(F.lit(1), F.least(F.col("n_b"), F.ceil(F.col("cells") / F.col("k_a")))).cast("int")
    return grid.select("key", "k_a", F.col("k_a").alias("k_b") if square else k_b.alias("k_b"))


def _bucket(id_col: Column, k: Column) -> Column:
    return F.pmod(F.xxhash64(id_col), k.cast("long")).cast("int")


def block_join(
    a: DataFrame,
    a_key: str,
    a_id: str | list[str],
    b: DataFrame,
    b_key: str,
    b_id: str | list[str],
    condition: Column | None = None,
    pairs_per_cell: int = DEFAULT_PAIRS_PER_CELL,
    pairs_per_partition: int = DEFAULT_PAIRS_PER_PARTITION,
    unordered: bool = False,
) -> DataFrame:
    """Inner join of ``a`` and ``b`` on ``a[a_key] == b[b_key]``, skew-spread.

    Column names of ``a`` and ``b`` must not overlap. ``condition`` is an extra
    predicate evaluated inside the join. Inputs should be cheap to scan
    (written tables): they are read once to size the blocks and once to join.
    With ``unordered``, ``a`` and ``b`` are the same rows with one unique id: each
    two rows of a block come out once, in either order, and no row with itself.
    """
    spark = a.sparkSession
    a_ids = [a_id] if isinstance(a_id, str) else list(a_id)
    b_ids = [b_id] if isinstance(b_id, str) else list(b_id)
    # One row per block key: written once, then read for the total and the grid.
    sizes = stage(block_sizes(a, a_key, b, b_key).where("pairs > 0"), "block-sizes")
    total, rows = (int(n or 0) for n in sizes.agg(F.sum("pairs"), F.sum(F.col("n_a") + F.col("n_b"))).first())
    cores = spark.sparkContext.defaultParallelism
    partitions = min(max(2 * cores, math.ceil(total / pairs_per_partition), math.ceil(rows / ROWS_PER_PARTITION)), MAX_PARTITIONS_PER_CORE * cores)
    pairs_per_cell = max(pairs_per_cell, math.ceil(total / (CELLS_PER_PARTITION * partitions)))

    # Only blocks larger than a cell need a grid: fewer than CELLS_PER_PARTITION * partitions of them exist.
    grid = F.broadcast(_grid(sizes.where(F.col("pairs") > pairs_per_cell), pairs_per_cell, unordered))
    a_grid = grid.select(F.col("key").alias("_ka"), F.col("k_a").alias("_a_rows"), F.col("k_b").alias("_a_cols"))
    b_grid = grid.select(F.col("key").alias("_kb"), F.col("k_a").alias("_b_rows"), F.col("k_b").alias("_b_cols"))
    # Unordered pairs need only the cells on and above the diagonal.
    first_column = F.col("_row") if unordered else F.lit(0)
    last_row = F.col("_col") if unordered else F.col("_b_rows") - 1

    a_cells = (
        a.where(F.col(a_key).isNotNull())
        .join(a_grid, F.col(a_key) == F.col("_ka"), "left")
        .withColumn("_a_rows", F.coalesce("_a_rows", F.lit(1)))
        .withColumn("_a_cols", F.coalesce("_a_cols", F.lit(1)))
        .withColumn("_row", _bucket(F.struct(*a_ids), F.col("_a_rows")))
        .withColumn("_col", F.explode(F.sequence(first_column, F.col("_a_cols") - 1)))
        .withColumn("_cell_a", F.col("_row") * F.col("_a_cols") + F.col("_col"))
        .withColumn("_diagonal", F.col("_row") == F.col("_col"))
        .drop("_ka", "_a_rows", "_a_cols", "_row", "_col")
        .repartition(partitions, F.col(a_key), F.col("_cell_a"))
    )
    b_cells = (
        b.where(F.col(b_key).isNotNull())
        .join(b_grid, F.col(b_key) == F.col("_kb"), "left")
        .withColumn("_b_rows", F.coalesce("_b_rows", F.lit(1)))
        .withColumn("_b_cols", F.coalesce("_b_cols", F.lit(1)))
        .withColumn("_col", _bucket(F.struct(*b_ids), F.col("_b_cols")))
        .withColumn("_row", F.explode(F.sequence(F.lit(0), last_row)))
        .withColumn("_cell_b", F.col("_row") * F.col("_b_cols") + F.col("_col"))
        .drop("_kb", "_b_rows", "_b_cols", "_row", "_col")
        .repartition(partitions, F.col(b_key), F.col("_cell_b"))
    )
    on = (F.col(a_key) == F.col(b_key)) & (F.col("_cell_a") == F.col("_cell_b"))
    if unordered:
        on = on & (~F.col("_diagonal") | (F.col(a_ids[0]) < F.col(b_ids[0])))
    if condition is not None:
        on = on & condition
    return a_cells.join(b_cells, on, "inner").drop("_cell_a", "_cell_b", "_diagonal")
