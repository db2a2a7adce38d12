"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles have a resemblance of
at least ``threshold`` percent.  Plain banding needs as many groups of MinHash
values as it has hash tables.  Here two collections of ``HALVES`` small groups
are computed, and every pair of one from each collection forms the key of a
table: ``HALVES`` squared tables from ``2 * HALVES`` groups.

* Documents with equal sets are one class and stand in for each other.
* In every table, the members of a bucket are compared with its smallest id,
  its hub.  Links that hold on the full sets join documents to components.
* Most groups of alike documents are joined by then.  A document that is in
  another component than a hub it met is compared with all that met the hub,
  in blocks that yield one link per component, so no pair that shares a table
  stays untested and no list of all pairs is made.

A pair with exactly 80 percent resemblance shares no table with a probability
of 0.04 percent, a pair with 85 percent of 0.02 in a thousand.

Null, empty and blank texts have an empty set and are linked with nothing.  A
text with fewer words than a shingle has its whole word sequence as its one
shingle.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.llm.components import connected_components
from rehablens.llm.id_filter import filter_bit, id_filter, passes
from rehablens.llm.texts import mix, shingle_sets, utf8_slices
from rehablens.llm.workers import forget
from rehablens.storage import materialize

#: Small groups in each of the two collections.
HALVES = 12
#: MinHash values in a small group.
GROUP = 3
#: Shingles in a block when all documents that met a hub are compared.
BLOCK_SHINGLES = 1 << 20

_SEEDS = mix(np.arange(1, 4 * HALVES * GROUP + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``2 * HALVES * GROUP`` minima (rows) over each non-empty set (columns); ``first`` is where sets start."""
    out = np.empty((2 * HALVES * GROUP, len(first)), np.uint64)
    for k in range(len(out)):
        out[k] = np.minimum.reduceat((shingles ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1)), first)
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets), left and right (the small groups' keys)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for part in utf8_slices(batch.column(1)):
                sets, first = shingle_sets(part, width)
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                set_hash = np.zeros(len(sizes), np.uint64)
                halves = np.zeros((len(sizes), 2 * HALVES), np.uint64)
                if len(some):
                    starts = first[:-1][some]
                    set_hash[some] = np.add.reduceat(mix(sets), starts)
                    groups = min_hashes(sets, starts).reshape(2 * HALVES, GROUP, len(some))
                    keys = np.full((2 * HALVES, len(some)), 0, np.uint64) + _SEEDS[: 2 * HALVES, None]
                    for k in range(GROUP):
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, k])
                    halves[some] = keys.T
                rows = len(sizes)
                ends = pa.array(np.arange(rows + 1, dtype=np.int32) * HALVES)
                left, right = (pa.ListArray.from_arrays(ends, pa.array(h.reshape(-1).view(np.int64)))
                               for h in (halves[:, :HALVES].copy(), halves[:, HALVES:].copy()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, rows), pa.array(sizes), pa.array(set_hash.view(np.int64)), left, right],
                    ["doc_id", "n_shingles", "set_hash", "left", "right"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_hash long, left array<long>, right array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """doc_id and the hashes of all its distinct shingles, for all ``wanted`` documents and few others.

    The wanted ids go to the tasks as a filter, so that no text is shuffled.
    """
    passing = id_filter(wanted)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(passes(passing, batch.column(2)))
            for part in utf8_slices(batch.column(1)):
                sets, first = shingle_sets(part, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(first) - 1),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", filter_bit().alias("bit")).mapInArrow(build, f"doc_id {kind}, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach ``threshold`` percent resemblance."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common, n = F.size(F.array_intersect("of_a", "of_b")).cast("long"), F.size("of_a") + F.size("of_b")
    # The smaller set must hold at least the threshold's share of the larger one.
    alike = F.least(F.size("of_a"), F.size("of_b")) * 100 >= F.greatest(F.size("of_a"), F.size("of_b")) * threshold
    return pairs.join(left, "a").join(right, "b").where(alike & (common * 100 >= (n - common) * threshold)).select("a", "b")


def links_between_components(met: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links (``a``, ``b``) that join components whose documents met the same hub.

    ``met`` holds hub, doc_id, component and hub_component, without the hubs
    themselves, whose links are known.
    """
    met = met.join(sets, "doc_id")
    size, strays = F.size("shingles"), F.col("component") != F.col("hub_component")
    blocks = met.groupBy("hub").agg(
        (F.sum(F.when(strays, size).otherwise(0)) / BLOCK_SHINGLES).cast("int").alias("last_asking"),
        (F.sum(size) / BLOCK_SHINGLES).cast("int").alias("last_block"),
    )
    met = met.join(blocks, "hub")

    def part(last: str, seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(last) + 1).cast("int")

    columns = ["hub", "doc_id", "component", "shingles"]
    asking = met.where(strays).select(*columns, F.lit(True).alias("asks"), part("last_asking", 0).alias("asking"),
                                      F.explode(F.sequence(F.lit(0), "last_block")).alias("block"))
    others = met.select(*columns, F.lit(False).alias("asks"),
                        F.explode(F.sequence(F.lit(0), "last_asking")).alias("asking"), part("last_block", 1).alias("block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        others = rows[~rows["asks"]]
        links = []
        if len(others):
            known, codes = np.unique(np.concatenate(others["shingles"].to_list()), return_inverse=True)
            sizes = others["shingles"].map(len).to_numpy()
            starts = np.cumsum(sizes) - sizes
            ids, components = others["doc_id"].to_numpy(), others["component"].to_numpy()
            for doc_id, component, own in rows.loc[rows["asks"], ["doc_id", "component", "shingles"]].itertuples(index=False):
                common = np.add.reduceat(np.isin(known, own, assume_unique=True)[codes], starts, dtype=np.int64)
                alike = (components != component) & (common * 100 >= (sizes + len(own) - common) * threshold)
                links += [(doc_id, b) for b in ids[alike][np.unique(components[alike], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"])

    kind = met.schema["doc_id"].dataType.simpleString()
    return asking.unionByName(others).groupBy("hub", "asking", "block").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Every document's n_shingles, component_id (smallest id it is linked to, itself included) and kept."""
    spark = docs.sparkSession
    signed = materialize(spark, signatures(docs, width), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    first = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    # Each row becomes HALVES squared keys, so the rows are spread before.
    first = first.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "set_hash")
    keys = first.select("doc_id", F.explode("left").alias("l"), "right").select(
        "doc_id", "l", F.explode("right").alias("r")).select(F.xxhash64("l", "r").alias("key"), "doc_id")
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = keys.join(buckets.select("key", "hub"), "key").where("doc_id > hub").select("hub", "doc_id").distinct()
    met = materialize(spark, met, "buckets")

    sets = materialize(spark, full_sets(docs, met.select("doc_id").union(met.select("hub")), width), "shingle-sets")
    links = materialize(spark, confirmed(met.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), sets, threshold), "links")
    joined = connected_components(links)

    placed = (met.join(joined.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
              .join(joined.select(F.col("id").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
              .select("hub", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                      F.coalesce("hub_component", "hub").alias("hub_component")))
    # Where all that met a hub are in one component, nothing is left to compare.
    mixed = placed.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = materialize(spark, placed.join(mixed.select("hub"), "hub", "left_semi"), "mixed-buckets")
    more = links_between_components(placed, sets, threshold)
    joined = connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    return (signed.select("doc_id", "n_shingles", "set_hash")
            .join(classes, ["set_hash", "n_shingles"], "left")
            .join(joined.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)
