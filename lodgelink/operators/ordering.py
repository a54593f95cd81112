"""Gap-free global ordinals without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves the whole table into a
single partition. Instead the table is range-sorted (Spark samples the sort
keys, so even a hot key is split across partitions), each row takes its
position inside its partition, and a table of per-partition counts (one row
per partition) turns positions into global ordinals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.workspace import stage

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: position of each row in ``order``, counted from ``start``."""
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_ord_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_ord_row"),
    )
    written = stage(sorted_rows, "ordinal")
    counts = written.groupBy("_ord_part").agg(F.count(F.lit(1)).alias("_ord_n"))
    # One row per partition of the sorted table.
    before = F.coalesce(F.sum("_ord_n").over(Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_ord_part", before.alias("_ord_offset"))
    return (
        written.join(F.broadcast(offsets), "_ord_part")
        .withColumn(name, F.col("_ord_offset") + F.col("_ord_row") + F.lit(start))
        .drop("_ord_part", "_ord_row", "_ord_offset")
    )
