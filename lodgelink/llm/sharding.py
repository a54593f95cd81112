"""Shards of near-equal bytes by histogram sort.

Every row gets a place on a line of 2^63 positions, derived from its content, so
the order within and across shards is a fixed shuffle. The bytes below candidate
boundaries are counted exactly; each boundary that still misses its target is
probed again between the two candidates around the target. Once all boundaries
meet the tolerance, the rows move a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.workspace import stage

#: Bits of position that one round of probes resolves: 1,024 candidates per open boundary.
ROUND_BITS = 10

#: Rows that are sorted and numbered together, on average.
PART_ROWS = 500_000

_BITS = 63


def _position(columns: list[str]) -> Column:
    """Content decides all but the last 16 bits; these spread rows that repeat each other entirely."""
    content = F.shiftrightunsigned(F.xxhash64(*columns), 1)
    repeat = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0xFFFF))
    return content.bitwiseAND(F.lit(~0xFFFF)).bitwiseOR(repeat)


def find_boundaries(placed: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Positions at which shards 1, 2, ... start, for rows with ``position`` and ``size``."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / n_shards
    fixed: dict[int, int] = {}
    # By interval number at the present width: bytes below it. All boundaries start in the whole line.
    below = {0: 0}
    open_in = {shard: 0 for shard in range(1, n_shards)}
    width = _BITS
    while open_in:
        step = min(ROUND_BITS, width)
        interval = F.shiftright("position", width) if width < _BITS else F.lit(0).cast("long")
        width -= step
        cells = (
            placed.where(interval.isin(sorted(set(open_in.values()))))
            .groupBy(F.shiftright("position", width).alias("cell"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
            .collect()  # at most 2^ROUND_BITS rows for each open boundary
        )
        by_interval: dict[int, list] = {}
        for row in sorted(cells):
            by_interval.setdefault(row.cell >> step, []).append(row)
        next_below, next_open = {}, {}
        for shard, interval_no in open_in.items():
            target, done = total * shard / n_shards, below[interval_no]
            rows = by_interval.get(interval_no, [])
            place = (interval_no + 1) << (width + step)
            for row in rows:
                if done + row["size"] >= target:
                    before, after = target - done, done + row["size"] - target
                    if min(before, after) <= allowed or row.n == 1 or width == 0:
                        place = (row.cell + (after < before)) << width
                    else:
                        next_below[row.cell], next_open[shard] = done, row.cell
                    break
                done += row["size"]
            if shard not in next_open:
                fixed[shard] = place
        below, open_in = next_below, next_open
    return [min(fixed[shard], 2**_BITS - 1) for shard in range(1, n_shards)]


def shard_rows(rows: DataFrame, size: Column, n_shards: int, tolerance: float = 0.001) -> DataFrame:
    """``row`` (the input row as a struct), its ``size``, ``shard`` and ``slot``.

    Shards differ from an equal share of the summed sizes by at most ``tolerance``
    of a share at each end, or by one row where a single row is larger than that.
    Slots count from 0 without gaps within a shard. A null size counts as 0. Whole
    repeated rows are spread like any others. An empty table gives an empty result.
    Columns of map type cannot be hashed and must be left out or cast.
    """
    placed = stage(
        rows.select(
            F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            _position([f"`{c}`" for c in rows.columns]).alias("position"),
        ),
        "placed",
    )
    starts = find_boundaries(placed, n_shards, tolerance)
    bits = max(6, (placed.count() // PART_ROWS).bit_length())
    shard = F.lit(0)
    if starts:
        shard = F.size(F.filter(F.array(*(F.lit(s).cast("long") for s in starts)), lambda s: s <= F.col("position")))
    dealt = placed.withColumns({"shard": shard, "part": F.shiftright("position", _BITS - bits)})
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of a shard.
    offsets = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("position"))
    return dealt.join(offsets, ["shard", "part"]).select(
        "row", "size", "shard", (F.col("offset") + within - 1).alias("slot")
    )
