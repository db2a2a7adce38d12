"""Text quality by a generalised additive model with pairwise interactions.

A text is described by ``FEATURES``: what its characters, words and lines look
like, never its language, source or identity.  Each feature is cut into bins.
Shallow trees, each seeing one feature, are boosted in turn, feature after
feature, and add up to one lookup table per feature; the pairs of features
that explain most of what is left get a two-way table in the same manner.  A
score is the logistic function of the sum of the entries that a text's bins
point to.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, taken in the
order of a hash of their ids.  Null and empty texts have all features 0 and are
scored like any other.  Without usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rehablens.llm.texts import IS_SPACE, TextSlice, utf8_slices, word_hashes
from rehablens.llm.workers import forget

FEATURES = (
    "log_bytes", "upper", "digits", "spaces", "line_ends", "punctuation", "symbols", "top_symbol",
    "word_bytes", "distinct_words", "repeated_pairs",
)
#: Labelled documents that a fit uses at most.
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 60
RATE = 0.1

_B = np.arange(256)
_UPPER = (_B >= 65) & (_B <= 90)
_LETTER = _UPPER | ((_B >= 97) & (_B <= 122)) | (_B >= 128)
_DIGIT = (_B >= 48) & (_B <= 57)
_PUNCTUATION = np.isin(_B, list(b".,;:'\"()?-"))
_SYMBOL = ~(IS_SPACE | _LETTER | _DIGIT | _PUNCTUATION) & (_B > 32)


def text_features(texts: TextSlice) -> np.ndarray:
    """``FEATURES`` (columns) of every text (rows)."""
    n = len(texts.offsets) - 1
    out = np.zeros((n, len(FEATURES)))
    words, first = word_hashes(texts)
    for k, (a, b, wa, wb) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], first[:-1], first[1:], strict=True)):
        if a == b:
            continue
        counts = np.bincount(texts.data[a:b], minlength=256)
        size, own = b - a, words[wa:wb]
        letters, symbols = max(counts[_LETTER].sum(), 1), counts * _SYMBOL
        out[k, :8] = (np.log(size), counts[_UPPER].sum() / letters, counts[_DIGIT].sum() / size, counts[IS_SPACE].sum() / size,
                      counts[10] / size, counts[_PUNCTUATION].sum() / size, symbols.sum() / size, symbols.max() / size)
        if len(own):
            out[k, 8:10] = (size - counts[IS_SPACE].sum()) / len(own), len(np.unique(own)) / len(own)
        if len(own) > 1:
            out[k, 10] = 1 - len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / (len(own) - 1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to a two-way table."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The leaf value of each bin in a tree that splits the bins at most ``depth`` times in a row."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(left_g):
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best split of a two-way table into four parts, and what the split gains."""
    cg, ch = (np.pad(np.cumsum(np.cumsum(x, 0), 1), ((1, 0), (1, 0))) for x in (g, h))

    def parts(c: np.ndarray) -> np.ndarray:
        a, left, top = c[1:-1, 1:-1], c[1:-1, -1:], c[-1:, 1:-1]
        return np.array([a, left - a, top - a, c[-1, -1] - left - top + a])

    pg, ph = parts(cg), parts(ch)
    if not pg.size:
        return np.zeros_like(g), 0.0
    gains = _gain(pg, ph).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaves = pg[:, i, j] / (ph[:, i, j] + 1)
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaves
    return out, float(gains[i, j] - _gain(g.sum(), h.sum()))


def fit_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost one table per feature in turn, then two-way tables for the pairs that gain most."""
    n_features = len(FEATURES)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    total = np.full(len(labels), np.log(share / (1 - share)))
    intercept = float(np.log(share / (1 - share)))
    edges = [_edges(features[:, k], BINS) if len(labels) else np.empty(0) for k in range(n_features)]
    pair_edges = [_edges(features[:, k], PAIR_BINS) if len(labels) else np.empty(0) for k in range(n_features)]
    model = AdditiveModel(intercept, edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    if not len(labels):
        return model

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    bins = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)]
    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = (np.bincount(bins[k], x, len(table)) for x in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[k]]

    coarse = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(pair_edges)]

    def two_way(pair: tuple[int, int], x: np.ndarray) -> np.ndarray:
        a, b = (len(pair_edges[k]) + 1 for k in pair)
        return np.bincount(coarse[pair[0]] * b + coarse[pair[1]], x, a * b).reshape(a, b)

    g, h = slopes()
    gains = {pair: _pair_tree(two_way(pair, g), two_way(pair, h))[1] for pair in combinations(range(n_features), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros_like(two_way(pair, g)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            g, h = slopes()
            step = RATE * _pair_tree(two_way(pair, g), two_way(pair, h))[0]
            table += step
            total += step[coarse[pair[0]], coarse[pair[1]]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from: a fifth, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on the labelled documents that are not held out, at most ``sample_rows`` of them."""
    usable = labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in utf8_slices(batch.column(1)):
                found = text_features(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(found)), pa.array(list(found), pa.list_(pa.float64()))],
                    ["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("quality").cast("double"), "text")
            .mapInArrow(describe, "quality double, features array<double>").collect())
    # A fixed order makes the sums, and so the model, the same in every run.
    rows = sorted((r.features, r.quality) for r in rows)
    return fit_model(np.array([x for x, _ in rows]).reshape(-1, len(FEATURES)), np.array([y for _, y in rows]))


def with_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is of good quality."""
    docs = docs.drop("score")
    columns = docs.columns
    at = columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            scores = [model.score(text_features(part)) for part in utf8_slices(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))], [*columns, "score"])

    return docs.mapInArrow(add, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by a model learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return with_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
