"""Tables kept as changes by micro-batch.

Every batch writes what it changed to a folder of its own, named by the batch
number.  A batch that is repeated after a failure, even one in the middle of a
write, replaces its own folder and nothing else, and a batch costs as much as it
has changes, whatever the table's size.  Readers merge the changes: they take the
latest row of every key, or add up rows that count something.

Every ``MERGE_EVERY``-th batch also merges all changes so far into a folder of their
own, so readers never go through the whole history.  They start from the last
merged folder that a later batch has followed, as only that one is surely
complete.  Folders with smaller numbers are not read any more and can be deleted
by whoever owns the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, MERGED = "batch", "merged"
MERGE_EVERY = 100

#: Merges rows that carry the number of their batch; the result has the same other columns.
Merge = Callable[[DataFrame], DataFrame]


def keep_latest(keys: list[str]) -> Merge:
    """One row per key, from the latest batch that changed it; null keys are keys like others."""
    def merge(changes: DataFrame) -> DataFrame:
        rest = [c for c in changes.columns if c not in (*keys, BATCH)]
        return changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH).alias("row")).select(*keys, "row.*")

    return merge


def add_up(keys: list[str]) -> Merge:
    """One row per key, with the sums of all other columns."""
    def merge(changes: DataFrame) -> DataFrame:
        rest = [c for c in changes.columns if c not in (*keys, BATCH)]
        return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rest])

    return merge


def write_batch(changes: DataFrame, path: str, batch_id: int, merge: Merge | None = None) -> None:
    """Write the changes of one batch, in place of what an earlier attempt has left."""
    changes.write.mode("overwrite").parquet(f"{path}/{MERGED}=0/{BATCH}={batch_id}")
    if merge is not None and batch_id > 0 and batch_id % MERGE_EVERY == 0:
        merged = merge(read_changes(changes.sparkSession, path, batch_id)).select(*changes.columns)
        merged.write.mode("overwrite").parquet(f"{path}/{MERGED}=1/{BATCH}={batch_id}")


def start_table(spark: SparkSession, path: str, schema) -> None:
    """Make the table readable before its first batch: an empty one that comes before all others."""
    write_batch(spark.createDataFrame([], schema), path, -1)


def read_changes(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The changes that make up the table after its last batch, or the batch ``upto``, with their batch numbers."""
    table = spark.read.parquet(path)
    if upto is None:
        upto = table.agg(F.max(BATCH)).first()[0] or 0
    start = table.where((F.col(MERGED) == 1) & (F.col(BATCH) < upto)).agg(F.max(BATCH)).first()[0]
    own = (F.col(MERGED) == 0) & (F.col(BATCH) <= upto)
    if start is not None:
        own = (own & (F.col(BATCH) > start)) | ((F.col(MERGED) == 1) & (F.col(BATCH) == start))
    return table.where(own).drop(MERGED)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table's rows, the latest of every key."""
    return keep_latest(keys)(read_changes(spark, path))
