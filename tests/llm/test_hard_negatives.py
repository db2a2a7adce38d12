"""Hard negatives and packed products against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rehablens.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, rank string, score string, block string"


@pytest.mark.parametrize(("most", "dims"), [(3, 5), (150, 64), (40_000, 9), (10**12, 4)])
def test_packed_products_are_exact(most, dims):
    rng = np.random.default_rng(most)
    vectors, anchors = rng.integers(-most, most + 1, (31, dims)), rng.integers(-most, most + 1, (7, dims))
    vectors[0], anchors[0], vectors[1] = most, most, -most
    packed = hn.PackedVectors(vectors, most)
    assert packed.fields > 1 or packed.bits > 26
    assert (packed.scores(anchors) == anchors.astype(object) @ vectors.astype(object).T).all()


def _expected(rows, every):
    rows = {k: (label, v) for k, label, v in reversed(rows) if label is not None and v is not None and None not in v}
    def scores(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=False))

    out = set()
    for a in (k for k in rows if k % every == 0):
        order = sorted((k for k in rows if k != a), key=lambda k: (-scores(a, k), k))
        for p in [k for k in order if rows[k][0] == rows[a][0]][:5]:
            bar = scores(a, p)
            near = [k for k in order if rows[k][0] != rows[a][0] and 50 * bar <= 100 * scores(a, k) <= 95 * bar]
            out |= {(a, p, r, k, bar, scores(a, k)) for r, k in enumerate(near[:3], 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "SCORES_AT_ONCE", 200)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 40, (4, 12))
    rows = [(k, int(c), np.floor(centres[c] + rng.normal(0, 45, 12)).astype(int).tolist()) for k, c in enumerate(rng.integers(0, 4, 300))]
    rows += [(k, k % 3, rows[10][2]) for k in range(300, 420)]  # many ties
    rows += [(420, 1, rows[3][2][:5]), (421, None, rows[3][2]), (422, 1, None), (425, 1, [1, None]), (430, 2, []), (440, 9, rows[4][2])]
    frame = spark.createDataFrame([(*r, "own", "own", "own") for r in [*rows, rows[20], rows[5]]], SCHEMA).repartition(5)
    got = [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 300 and set(got) == _expected(rows, 10)


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
