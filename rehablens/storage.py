"""Where jobs write their tables, checkpoints and fitted state.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, or else under its warehouse folder, which all
executors share too.  The choice is the same on every master.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/job_tables"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root, unique to this run."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table and read it back, cutting the lineage.

    Later jobs read the written files, so a lost executor does not force the
    whole upstream plan to be recomputed.
    """
    path = new_location(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate that several later passes read.

    Used for reduced tables (value counts, per-prefix counts) that feed
    scalar subqueries and joins, so the upstream scan and aggregation run
    once.  The checkpoint goes to the shared checkpoint folder, so it
    survives the loss of an executor.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
