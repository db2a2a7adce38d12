"""Midranks and exact quantiles from cumulative counts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rehablens.operators import ranks
from rehablens.operators.ranks import exact_quantiles, midranks, row_numbers, value_counts
from tests.worked import worked


def _midranks(spark, values, by=()):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    out = midranks(value_counts(df, "v"), "v").collect()
    return {r["v"]: r["midrank"] for r in out}


def test_midranks_example(spark):
    assert _midranks(spark, [5, 10, 10, 15]) == {5.0: 1.0, 10.0: 2.5, 15.0: 4.0}


def test_midranks_worked_table(spark):
    got = {r["y"]: r["midrank"] for r in midranks(value_counts(worked(spark), "y"), "y").collect()}
    assert got == {5.0: 1.0, 10.0: 3.0, 15.0: 6.5, 20.0: 9.5, 30.0: 11.0, 60.0: 12.0}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_midranks_match_numpy_and_sum_law(spark, values):
    got = _midranks(spark, values)
    arr = np.array(values, dtype=float)
    order = arr.argsort(kind="stable")
    ranks = np.empty(len(arr))
    ranks[order] = np.arange(1, len(arr) + 1)
    for v in set(values):
        assert abs(got[float(v)] - ranks[arr == v].mean()) < 1e-9
    n = len(values)
    assert abs(sum(got[float(v)] for v in values) - n * (n + 1) / 2) < 1e-6


def test_global_and_grouped_quantiles_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=500), np.full(300, 2.0), rng.integers(0, 5, 200)])
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(values)], "v double, g int")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p99": 0.99}
    glob = exact_quantiles(df, "v", probs).collect()[0]
    for name, q in probs.items():
        assert abs(glob[name] - np.quantile(values, q)) < 1e-9
    grouped = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        sub = values[np.arange(len(values)) % 3 == g]
        for name, q in probs.items():
            assert abs(grouped[g][name] - np.quantile(sub, q)) < 1e-9


def test_quantiles_of_a_group_spread_over_tasks(spark, monkeypatch):
    """One group holds most of the distinct values, and another has no name."""
    rng = np.random.default_rng(3)
    groups = rng.choice(["hot", "hot", "hot", "hot", "a", None], 3000).tolist()
    values = [float(rng.integers(0, 900 if g == "hot" else 30)) for g in groups]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v double")
    probs = {"q1": 0.25, "q2": 0.5, "p99": 0.99}
    for held in (0, 100):
        monkeypatch.setattr(ranks, "HELD_VALUES", held)
        got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
        assert set(got) == {"hot", "a", None}
        for g, r in got.items():
            own = [v for h, v in zip(groups, values) if h == g]
            assert r["n_values"] == len(own)
            assert all(abs(r[name] - np.quantile(own, q)) < 1e-9 for name, q in probs.items())


def test_quantile_example_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = exact_quantiles(df, "v", {"a": 0.25, "b": 0.5, "c": 0.75}).collect()[0]
    assert (r["a"], r["b"], r["c"]) == (1.75, 2.5, 4.75)
    assert r["n_values"] == 4


def test_ranks_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(400)], "v double")
    a = {r["v"]: r["midrank"] for r in midranks(value_counts(df.repartition(1), "v"), "v").collect()}
    b = {r["v"]: r["midrank"] for r in midranks(value_counts(df.repartition(7, F.rand()), "v"), "v").collect()}
    assert a == b


def test_row_numbers_match_brute_force_with_a_hot_group(spark):
    """A group holding a third of the rows spans several tasks and is still numbered exactly."""
    rng = np.random.default_rng(7)
    rows = [("hot", int(n), f"v{i:05d}") for i, n in enumerate(rng.integers(0, 20, 600))]
    rows += [(g, int(n), f"w{i:05d}") for i, (g, n) in
             enumerate(zip(rng.choice(["a", "b", "c", ""], 1200), rng.integers(0, 20, 1200)))]
    rows += [(None, 3, "x1"), (None, 3, "x0")]
    df = spark.createDataFrame(rows, "g string, n long, value string").repartition(6)
    out = row_numbers(df, ["g"], [F.desc("n"), F.asc("value")], "rank")
    got = {(r["g"], r["value"]): r["rank"] for r in out.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_row_numbers_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 2, 5, 4]], "v double")
    out = row_numbers(df, [], [F.asc("v")], "r").collect()
    assert {r["v"]: r["r"] for r in out} == {1.0: 1, 2.0: 2, 3.0: 3, 4.0: 4, 5.0: 5}


def test_row_numbers_stay_gapless_without_exchange_reuse(spark):
    """Range boundaries are sampled anew by every read of an unwritten plan."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(600_000).select(F.format_string("%07d", "id").alias("category"), F.rand(1).alias("unused"))
        out = row_numbers(df, [], [F.asc("category")], "position")
        wrong = out.where(F.col("position") - 1 != F.col("category").cast("long")).count()
        assert (out.count(), wrong) == (600_000, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
