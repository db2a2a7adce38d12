"""Connected components of a graph of document ids, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.storage import reuse


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a``, ``b``); the component is its smallest id.

    Alternates two steps until nothing changes.  Each node links its larger
    neighbours to the smallest node it knows, then its smaller neighbours and
    itself.  Components become stars around their smallest id after a number of
    steps that grows with the logarithm of their size, and no step has more
    links than the input.  An edge with a null end or equal ends is ignored.
    """
    links = reuse(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = reuse(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    centres = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(centres)
