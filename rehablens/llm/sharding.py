"""Shards of nearly equal size by minimax contiguous partition.

Documents with equal texts stay together.  Their groups are ordered by a hash
of the text and gathered into ``BLOCKS`` atomic blocks of neighbouring hashes;
the blocks' sizes are all that leaves the executors, however large the corpus.
A binary search finds the smallest capacity with which the ordered blocks fit
the shards, each capacity being checked by filling shards greedily.  The cuts
are then placed as evenly as that capacity allows.

Null texts have size 1 and stand with the empty texts.  Rows with equal
document ids are numbered each.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rehablens.storage import materialize

#: Ordered atomic blocks to cut between: a shard of 16 has about 4,000 of them.
BLOCKS = 1 << 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``sizes``, kept in order, fit into ``shards`` contiguous shards."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max(max(sizes, default=0), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Positions where each further shard starts; no shard is larger than the smallest capacity."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    # The earliest start of each shard from which it and all later ones can hold the rest.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, even)
        if near and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, earliest[left], at), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's size (UTF-8 bytes plus 1), text_crc32, shard and slot (gapless from 0 in its shard)."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = materialize(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BLOCKS)).cast("int").alias("block")), "document-sizes")
    # At most BLOCKS rows.
    sizes = [0] * BLOCKS
    for row in sized.groupBy("block").agg(F.sum("size").alias("size")).collect():
        sizes[row.block] = row.size
    shard = sum((F.when(F.col("block") >= cut, 1).otherwise(0) for cut in contiguous_cuts(sizes, shards)), F.lit(0))

    # Slots are numbered in lanes, so that no task holds a whole shard or a large group of equal texts.
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = sized.withColumns({"shard": shard, "lane": F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int")})
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "lane").agg(F.count("*").alias("n")).select(
        "shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("slot", within - 1)
            .join(F.broadcast(starts), ["shard", "lane"])  # a row per shard and lane
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, copies of a text together."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
