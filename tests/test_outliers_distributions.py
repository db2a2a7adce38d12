"""IQR outliers, per-group anomalies, box plots, histograms and densities."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rehablens.operators.distributions import box_stats, grouped_long, histogram, kde, violin
from rehablens.operators.outliers import group_anomalies, iqr_fences, outlier_rates, to_long
from tests.worked import worked


def test_iqr_fences_and_rate_worked(spark):
    long = to_long(worked(spark), ["id"], ["y"])
    fences = iqr_fences(long)
    rates = {row["column"]: row for row in outlier_rates(long, fences, ["y", "no_values"]).collect()}
    assert rates["no_values"]["n"] == 0 and rates["no_values"]["pct"] is None
    r = rates["y"]
    assert (r["lower"], r["upper"], r["n"], r["n_outliers"]) == (-5.0, 35.0, 12, 1)
    assert abs(r["pct"] - 8.333333) < 1e-5


def test_group_anomalies_edges(spark):
    rows = [("a", 15.0)] * 10 + [("a", 16.0)] + [("b", 15.0)] * 9 + [("b", 60.0)] + [("c", 15.0)] * 11
    df = spark.createDataFrame(rows, "t string, v double")
    out = group_anomalies(df, "t", "v", {}, more_than=10).collect()
    assert [(r["t"], r["v"]) for r in out] == [("a", 16.0)]
    assert abs(out[0]["zscore"] - 3.015113) < 1e-6
    constant = group_anomalies(df.where("t = 'c'"), "t", "v", {}, more_than=10, z=-1.0, ratio=0.5)
    assert all(r["zscore"] is None for r in constant.collect())


def test_box_stats_worked(spark):
    long = grouped_long(worked(spark), "y", {"all": F.lit("all"), "grp": F.col("grp")})
    got = {(r["grouping"], r["grp"]): r for r in box_stats(long).collect()}
    r = got[("all", "all")]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (12, 10.0, 15.0, 20.0)
    assert (r["whisker_low"], r["whisker_high"], r["n_beyond"]) == (5.0, 30.0, 1)
    assert got[("grp", "A")]["n"] == 4


def test_histogram_worked_and_sum_law(spark):
    rows = histogram(worked(spark), "y", bins=5).orderBy("bin").collect()
    assert [r["lower"] for r in rows] == [5.0, 16.0, 27.0, 38.0, 49.0]
    assert rows[-1]["upper"] == 60.0
    assert [r["n"] for r in rows] == [8, 2, 1, 0, 1]
    constant = spark.createDataFrame([(3.0,)] * 4, "y double")
    c = histogram(constant, "y", bins=4).orderBy("bin").collect()
    assert c[0]["lower"] == 2.5 and c[-1]["upper"] == 3.5 and sum(r["n"] for r in c) == 4


def test_kde_matches_numpy(spark):
    y = np.array([r[4] for r in worked(spark).collect()])
    out = kde(worked(spark), "y", grid=200, hist_bins=30).orderBy("point").collect()
    h = y.std(ddof=1) * len(y) ** (-0.2)
    assert abs(out[0]["bandwidth"] - 8.808878) < 1e-6 and abs(h - 8.808878) < 1e-6
    xs = np.linspace(y.min(), y.max(), 200)
    dens = np.exp(-((xs[:, None] - y[None, :]) / h) ** 2 / 2).sum(1) / (len(y) * h * math.sqrt(2 * math.pi))
    assert len(out) == 200
    assert np.allclose([r["density"] for r in out], dens, rtol=1e-9)
    at15 = np.exp(-((15 - y) / h) ** 2 / 2).sum() / (len(y) * h * math.sqrt(2 * math.pi))
    assert abs(at15 - 0.034026) < 1e-6
    assert abs(out[7]["scaled"] - dens[7] * 12 * (55 / 30)) < 1e-9


def test_kde_needs_spread(spark):
    assert kde(spark.createDataFrame([(1.0,), (1.0,)], "y double"), "y").count() == 0


def test_violin_groups(spark):
    out = violin(worked(spark), "grp", "y", grid=100)
    counts = {r["grp"]: r["count"] for r in out.groupBy("grp").count().collect()}
    assert counts == {"A": 100, "B": 100, "C": 100}
    a = [r for r in out.where("grp = 'A'").orderBy("point").collect()]
    ya = np.array([5.0, 10.0, 10.0, 15.0])
    h = ya.std(ddof=1) * 4 ** (-0.2)
    assert abs(a[0]["x"] - (5 - 2 * h)) < 1e-9 and abs(a[-1]["x"] - (15 + 2 * h)) < 1e-9
    assert (a[0]["q1"], a[0]["median"], a[0]["q3"]) == (8.75, 10.0, 11.25)


def test_kde_single_value_gives_no_rows(spark):
    assert kde(spark.createDataFrame([(4.0,)], "y double"), "y").count() == 0
