"""Hard negatives for contrastive training, scored by packed products.

An anchor's positives are the vectors of its own label with the highest inner
products.  Its hard negatives for a positive are the vectors of other labels that
score highest while staying between two shares of the positive's score: near
enough to be hard, and far enough not to be positives with a wrong label.

Vectors have integer components.  A block of vectors is packed: a bias makes all
components non-negative, and the components of several vectors fill separate bit
fields of one wide integer.  Multiplying by an anchor's biased component and adding
up over the dimensions gives the products of all these vectors at once, since no
field can outgrow its bits; taking the biases off leaves exact scores.  Integers up
to 53 bits are held in doubles, which multiply and add them exactly; wider ones are
Python integers.

A task holds one block of vectors, and all anchors stream through it in batches,
so its memory depends on neither the number of vectors nor that of anchors.  Only
the best few of each block leave it.  Ties go to the smaller id.  Rows without
label or vector, or with a null component, take no part; of rows with equal ids the
first by label and vector does.  Of vectors with different lengths, the shorter one
counts as ending in zeros.  Other columns are ignored.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Memory for the components of a block.
BLOCK_BYTES = 32 << 20
#: Scores worked out at a time.
SCORES_AT_ONCE = 1 << 21
#: Doubles hold integers of so many bits exactly.
DOUBLE_BITS = 53
#: Vectors packed in one Python integer, where fields are too wide for doubles.
WIDE_FIELDS = 8


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` integers, ending in zeros where a vector is shorter."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class PackedVectors:
    """A block of vectors with components from -``most`` to ``most``, several to an integer."""

    def __init__(self, vectors: np.ndarray, most: int):
        self.n, n_dims = vectors.shape
        self.bias = most
        self.bits = max((n_dims * (2 * most) ** 2).bit_length(), 1)
        self.in_doubles = self.bits <= DOUBLE_BITS
        self.fields = DOUBLE_BITS // self.bits if self.in_doubles else WIDE_FIELDS
        kind = np.int64 if self.in_doubles else object
        places = -(-self.n // self.fields)
        biased = np.zeros((self.fields * places, n_dims), kind)
        biased[: self.n] = vectors.astype(kind) + most
        #: Field f of integer p belongs to vector f * places + p.
        packed = sum(biased[f * places : (f + 1) * places] << (self.bits * f) for f in range(self.fields))
        self.packed = packed.T.astype(np.float64 if self.in_doubles else object)
        #: What the biases add to a score, besides the part that depends on the anchor.
        self.added = most * vectors.astype(kind).sum(axis=1) + n_dims * most * most

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products: one row per anchor, one column per vector."""
        biased = anchors.astype(object) + self.bias if not self.in_doubles else (anchors + self.bias).astype(np.float64)
        products = biased @ self.packed
        if self.in_doubles:
            products = products.astype(np.int64)
        mask = (1 << self.bits) - 1
        sums = np.concatenate([(products >> (self.bits * f)) & mask for f in range(self.fields)], axis=1)[:, : self.n]
        return sums - self.added - self.bias * anchors.astype(products.dtype).sum(axis=1)[:, None]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, the first of equal ones first."""
    at = np.flatnonzero(allowed)
    own = scores[at]
    if len(at) > k:
        own_best = own >= np.partition(own, len(own) - k)[len(own) - k]
        at, own = at[own_best], own[own_best]
    return at[np.argsort(-own, kind="stable")[:k]]


#: From an anchor row's scores, its id, label and positives, and the block's ids and labels: the rows to keep.
Choice = Callable[[np.ndarray, dict, np.ndarray, np.ndarray], Iterator[tuple]]


def _meet(vectors: DataFrame, anchors: DataFrame, blocks: int, width: int, most: int, choose: Choice, schema: str) -> DataFrame:
    """What ``choose`` keeps when every anchor meets every block of vectors."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    held = vectors.select(block.alias("block"), F.lit(False).alias("asks"), "vec_id", "label", "vector")
    asks = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)})
    # Of each block the vectors come first, by id, then the anchors.
    rows = held.unionByName(asks, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions(
        "asks", "vec_id", "label", "vector")
    names = [c.split()[0] for c in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, packed, ids, labels = [], None, None, None
        for batch in batches:
            n = batch.num_rows - batch.column("asks").true_count
            if n:
                own = batch.slice(0, n)
                parts.append((own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own.column("vector"), width)))
            if n == batch.num_rows or not parts:
                continue
            if packed is None:
                ids, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
                labels = np.concatenate([p[1] for p in parts])[first]
                packed = PackedVectors(np.concatenate([p[2] for p in parts])[first], most)
            step = max(SCORES_AT_ONCE // len(ids), 1)
            for a in range(n, batch.num_rows, step):
                some = batch.slice(a, step)
                scores = packed.scores(matrix(some.column("vector"), width))
                about = some.drop_columns(["vector"]).to_pylist()
                kept = [row for own, anchor in zip(scores, about, strict=True) for row in choose(own, anchor, ids, labels)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept, strict=True)] or
                                                 [pa.array([], pa.int64())] * len(names), names)

    return rows.mapInArrow(score, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Every anchor's best negatives for each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of integers; rows for which
    ``is_anchor`` holds are the anchors.  A negative scores from ``least_percent`` to
    ``most_percent`` of the positive.  ``rank`` counts from 1.
    """
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    anchors = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    usable = usable.select("vec_id", "label", "vector")
    size = usable.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(F.greatest(
        F.array_max("vector"), -F.array_min("vector"))).alias("most")).first()
    width, most = size.width or 0, size.most or 0
    # As few blocks as memory allows, for each of them meets all anchors, but work for every core.
    blocks = max(size.n * width * 8 // BLOCK_BYTES + 1, vectors.sparkSession.sparkContext.defaultParallelism)

    def alike(scores, anchor, ids, labels):
        for at in best(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives):
            yield anchor["vec_id"], ids[at], scores[at]

    def unlike(scores, anchor, ids, labels):
        other = labels != anchor["label"]
        for positive in anchor["positives"]:
            bar = positive["score"]
            low, high = -(-least_percent * bar // 100), most_percent * bar // 100
            for at in best(scores, other & (scores >= low) & (scores <= high), negatives):
                yield anchor["vec_id"], positive["vec_id"], bar, ids[at], scores[at]

    found = _meet(usable, anchors, blocks, width, most, alike, "anchor_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _meet(usable, anchors.join(found, "vec_id"), blocks, width, most, unlike,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
