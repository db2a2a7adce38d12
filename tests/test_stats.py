"""Correlation and rank tests against hand-worked values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rehablens.operators.profile import distinct_counts
from rehablens.operators.stats import (
    correlation_matrix,
    kruskal_wallis,
    pearson_test,
    spearman_test,
    token_effects,
)
from tests.worked import worked


def close(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_kruskal_wallis_worked(spark):
    r = kruskal_wallis(worked(spark), "grp", "y").collect()[0]
    assert (r["n"], r["k"]) == (12, 3)
    assert close(r["h"], 6.606089)
    assert close(r["p"], 0.036771, 1e-5)
    assert close(r["effect"], 0.418735)


def test_kruskal_undefined_cases(spark):
    one_group = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    r = kruskal_wallis(one_group, "g", "v").collect()[0]
    assert r["h"] is None and r["p"] is None and r["effect"] is None
    ties = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 1.0)], "g string, v double")
    r = kruskal_wallis(ties, "g", "v").collect()[0]
    assert r["h"] is None


def _flag_tokens(spark):
    return worked(spark).withColumn("tokens", F.when(F.col("flag") == 1, F.lit("F")))


def test_mann_whitney_and_cohens_d_worked(spark):
    r = token_effects(_flag_tokens(spark), "tokens", "y", more_than=5).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["n_with"], r["n_without"]) == (6, 6)
    assert close(r["u0"], 2.0)
    assert close(r["p"], 0.010780, 1e-4)
    assert close(r["d"], 1.270058)
    assert close(r["mean_without"], 10.833333)
    assert close(r["mean_with"], 26.666667)
    assert r["significant"] is True


def test_token_threshold_and_untrimmed_tokens(spark):
    rows = [(float(i), "a, b" if i < 5 else "a,b") for i in range(12)]
    df = spark.createDataFrame(rows, "v double, t string")
    got = {r["token"]: r["n_with"] for r in token_effects(df, "t", "v", more_than=5).collect()}
    # 'a' is held by 12 rows, 'b' by 7 and ' b' by 5 (not more than five, so untested).
    assert got == {"a": 12, "b": 7}


def test_token_effects_match_bruteforce(spark):
    rng = np.random.default_rng(3)
    toks = ["x", "y", "z", None]
    rows = [(float(rng.integers(0, 9)), ",".join(t for t in toks[: rng.integers(0, 4)] if t) or None)
            for _ in range(200)]
    df = spark.createDataFrame(rows, "v double, t string")
    got = {r["token"]: r for r in token_effects(df, "t", "v", more_than=5).collect()}
    v = np.array([r[0] for r in rows])
    ranks = np.array([(v < x).sum() + ((v == x).sum() + 1) / 2 for x in v])
    _, counts = np.unique(v, return_counts=True)
    ties = float((counts ** 3 - counts).sum())
    for tok, res in got.items():
        has = np.array([bool(r[1]) and tok in r[1].split(",") for r in rows])
        n1, n0, n = has.sum(), (~has).sum(), len(v)
        u0 = ranks[~has].sum() - n0 * (n0 + 1) / 2
        s = math.sqrt(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1))))
        z = (abs(u0 - n0 * n1 / 2) - 0.5) / s
        p = min(1.0, math.erfc(z / math.sqrt(2)))
        pooled = ((n1 - 1) * v[has].var(ddof=1) + (n0 - 1) * v[~has].var(ddof=1)) / (n - 2)
        d = (v[has].mean() - v[~has].mean()) / math.sqrt(pooled)
        assert close(res["u0"], u0) and close(res["p"], p, 1e-6) and close(res["d"], d)


def test_pearson_and_spearman_worked(spark):
    p = pearson_test(worked(spark), "x", "y").collect()[0]
    assert p["n"] == 12 and close(p["r"], 0.546718) and close(p["p"], 0.065858, 1e-4)
    s = spearman_test(worked(spark), "x", "y").collect()[0]
    assert s["n"] == 12 and close(s["rho"], 0.902214) and close(s["p"], 0.0000596357, 1e-4)


def test_spearman_invariant_under_increasing_transform(spark):
    base = worked(spark)
    a = spearman_test(base, "x", "y").collect()[0]["rho"]
    b = spearman_test(base.withColumn("y", F.exp(F.col("y") / 10)), "x", "y").collect()[0]["rho"]
    assert close(a, b, 1e-12)


def test_correlation_matrix_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 3.0), (2.0, None, 3.0), (3.0, 2.0, 3.0), (4.0, 9.0, 3.0)], "a double, b double, c double"
    )
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")][0] == 3 and close(got[("a", "b")][1], 0.826033)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == (4, 1.0)
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None


def test_all_tied_values_give_null_p(spark):
    rows = [(5.0, "a" if i < 6 else None) for i in range(12)]
    r = token_effects(spark.createDataFrame(rows, "v double, t string"), "t", "v").collect()[0]
    assert r["p"] is None and r["d"] is None and r["significant"] is False


def test_empty_tables_are_counted(spark):
    nothing = spark.createDataFrame([], "g string, v double")
    assert [tuple(r) for r in kruskal_wallis(nothing, "g", "v").collect()] == [(0, 0, None, None, None)]
    assert [tuple(r) for r in distinct_counts(nothing, ["g", "v"]).orderBy("column").collect()] == [("g", 0, 0), ("v", 0, 0)]
