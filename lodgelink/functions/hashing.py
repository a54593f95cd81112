"""Reproducible hash buckets for splitting pair tables.

A pair lands in a bucket by the MD5 digest of ``'<seed>:<a>:<b>'``: the first
eight hex digits read as an unsigned integer, modulo the bucket count. The
bucket depends only on the pair key, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_bucket(seed: int, a: Column, b: Column, buckets: int) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), a.cast("string"), b.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
