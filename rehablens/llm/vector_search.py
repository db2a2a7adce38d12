"""Exact top-k inner-product search by an impact-ordered, score-at-a-time index.

Vectors have integer components.  A block of vectors is indexed by postings:
for each dimension the vectors are ordered by their component and cut into
segments of ``SEGMENTS`` quantised impacts.  A query takes the segments of all
dimensions in descending order of impact, the gain they add over the worst
component in that dimension, and adds the gain to the scores of the segment's
vectors.  It stops once the vectors outside a small set provably cannot reach
the k-th best score any more; those inside are scored exactly.  Without such a
proof every vector stays possible and is scored, so results are exact in any case.

Queries meet all vectors in blocks: a task holds one block of queries and one
block of vectors and returns at most k rows per query.  Vectors that are null
or hold null or non-finite components take no part; of vectors with different
lengths, the shorter one counts as ending in zeros.  Equal scores rank by
smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block, on average.
BLOCK_VECTORS = 8192
QUERY_BLOCK_VECTORS = 2048
#: Quantised impacts of a dimension.
SEGMENTS = 16
#: Shares of all segments after which the search tries to prove that the rest cannot matter.
PROOFS = (0.75, 0.875)
#: The search stops when at most this share of the vectors may still be members of the result.
RESCORED = 0.1


class ImpactIndex:
    """Postings of a block of integer vectors, by dimension and quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)  # integers below 2^53 stay exact
        n, n_dims = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable")
        #: Of each dimension: rows by component, and their components.
        self.rows = np.ascontiguousarray(order.T)
        self.components = np.ascontiguousarray(np.take_along_axis(self.vectors, order, axis=0).T)
        cuts = np.unique(np.linspace(0, n, min(SEGMENTS, n) + 1).astype(np.int64))
        self.sizes = np.diff(cuts)
        self.least, self.most = self.components[:, cuts[:-1]], self.components[:, cuts[1:] - 1]

    def search(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best vectors other than ``own_id``."""
        n, other = len(self.ids), self.ids != own_id
        k = min(k, int(other.sum()))
        query = query.astype(np.float64)
        weight = query[:, None]
        # The impact of a posting is what it adds to the worst score of its dimension.
        worst = np.minimum(weight * self.least[:, :1], weight * self.most[:, -1:])
        impact = np.maximum(weight * self.least, weight * self.most) - worst
        order = np.argsort(-impact, axis=None, kind="stable")
        gains = weight * self.components - worst
        scores = np.zeros(n)
        taken = np.zeros(impact.size, bool)
        at, rows = 0, np.flatnonzero(other)
        for share in PROOFS if k else ():
            upto = int(share * len(order))
            now = np.zeros(impact.size, bool)
            now[order[at:upto]] = True
            taken |= now
            at = upto
            postings = np.repeat(now.reshape(impact.shape), self.sizes, axis=1)
            scores += np.bincount(self.rows[postings], gains[postings], n)
            # A posting still to come adds no more than the next impact in its dimension.
            ahead = np.where(taken.reshape(impact.shape), 0, impact).max(axis=1)
            unseen = ~np.repeat(taken.reshape(impact.shape), self.sizes, axis=1)
            most = scores + np.bincount(self.rows[unseen], np.repeat(ahead, unseen.sum(axis=1)), n)
            bar = np.partition(scores[other], -k)[-k]
            possible = np.flatnonzero(other & (most >= bar))
            if len(possible) <= max(k, RESCORED * n):
                rows = possible
                break
        exact = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][best], exact[best].astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best vectors for every query: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; rows for
    which ``is_query`` holds are the queries.  A query does not find itself.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    counts = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, query_blocks = counts.n // BLOCK_VECTORS + 1, counts.q // QUERY_BLOCK_VECTORS + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int")
    # Every block of vectors meets every block of queries in a task of its own.
    meets = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), block.alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asks = vectors.where(is_query).select("vec_id", "vector", F.lit(True).alias("asks"),
                                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                          query_block.alias("query_block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["vector"]))
        queries, found = rows[rows["asks"]], rows[~rows["asks"]]
        out = []
        if len(found) and width:
            index = ImpactIndex(found["vec_id"].to_numpy(), _matrix(found["vector"], width))
            for query_id, query in zip(queries["vec_id"], _matrix(queries["vector"], width), strict=True):
                ids, scores = index.search(query, k, query_id)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = asks.unionByName(meets).groupBy("block", "query_block").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column) -> Column:
    """Components as floor(256 * x); null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
