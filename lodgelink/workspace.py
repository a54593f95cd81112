"""Where jobs keep intermediate tables, models and outputs.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir``, or else in the warehouse: both are shared storage, so a written table survives the
loss of the executor that produced it and cuts the lineage of long plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for this application's intermediate data."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/lodgelink"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and read it back.

    Later stages scan the written table instead of recomputing the plan; scans
    keep predicate pushdown and column pruning.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
