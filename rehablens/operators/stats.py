"""Correlations and rank tests as distributed aggregates.

Rows are reduced to counts per distinct value before ranking, and rank sums
are taken by joining those counts (not the raw rows) to the midranks, so a
value shared by a large share of rows adds one row to the join.  Global
totals (row count, tie term) are scalar subqueries evaluated once.  P-values
come from Apache Commons Math through ``try_reflect``.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import nonempty_tokens, safe_divide
from rehablens.functions.special import chi2_sf, correlation_p, normal_two_sided
from rehablens.operators.ranks import midranks, tie_term, value_counts
from rehablens.storage import reuse


def _pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Correlation from centred sums; null for a constant column, clamped to [-1, 1]."""
    den = F.sqrt(sxx * syy)
    # least/greatest skip nulls, so the clamp stays inside the guard.
    return F.when(den > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / den)))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one aggregation."""
    aggs = []
    for a, b in combinations_with_replacement(columns, 2):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n|{a}|{b}"),
            F.regr_sxy(y, x).alias(f"sxy|{a}|{b}"),
            F.regr_sxx(y, x).alias(f"sxx|{a}|{b}"),
            F.regr_syy(y, x).alias(f"syy|{a}|{b}"),
        ]
    sums = df.agg(*aggs)
    entries = []
    for a, b in combinations_with_replacement(columns, 2):
        n = F.col(f"`n|{a}|{b}`")
        r = _pearson(F.col(f"`sxy|{a}|{b}`"), F.col(f"`sxx|{a}|{b}`"), F.col(f"`syy|{a}|{b}`"))
        r = F.when(n < 2, F.lit(None).cast("double")).otherwise(r)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        pairs = [(a, b)] if a == b else [(a, b), (b, a)]
        for ca, cb in pairs:
            entries.append(
                F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"),
                         n.cast("long").alias("n"), r.alias("r"))
            )
    return sums.select(F.inline(F.array(*entries)))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """n complete pairs, Pearson r and its two-sided p-value."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    sums = df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
    )
    r = F.when(F.col("n") < 2, F.lit(None).cast("double")).otherwise(
        _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))
    )
    return sums.select(F.col("n").cast("long").alias("n"), r.alias("r")).select(
        "n", "r", correlation_p(F.col("r"), F.col("n")).alias("p")
    )


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """n complete pairs, Spearman rho (Pearson r of midranks) and its p-value.

    Pairs are counted first; each column is ranked from its own value counts
    among the complete pairs; the weighted correlation of the ranks is taken
    around the known mean rank ``(n + 1) / 2``.
    """
    pairs = (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    pairs = reuse(pairs)
    rx = midranks(value_counts(pairs, "x", weight="c"), "x").select("x", F.col("midrank").alias("rx"))
    ry = midranks(value_counts(pairs, "y", weight="c"), "y").select("y", F.col("midrank").alias("ry"))
    n = pairs.agg(F.sum("c").cast("long")).scalar()
    mean_rank = (n + 1) / 2.0
    ranked = pairs.join(rx, "x").join(ry, "y")
    dx, dy, c = F.col("rx") - mean_rank, F.col("ry") - mean_rank, F.col("c")
    sums = ranked.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("n"),
        F.sum(c * dx * dy).alias("sxy"),
        F.sum(c * dx * dx).alias("sxx"),
        F.sum(c * dy * dy).alias("syy"),
    )
    rho = F.when(F.col("n") < 2, F.lit(None).cast("double")).otherwise(
        _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))
    )
    return sums.select("n", rho.alias("rho")).select(
        "n", "rho", correlation_p(F.col("rho"), F.col("n")).alias("p")
    )


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across groups, its chi-square p and effect size.

    ``effect = (H - (k - 1)) / (n - 1)``; it can be negative.  H, p and the
    effect are null with fewer than two groups or when every value ties.
    """
    gv = reuse(value_counts(df, value, [group]))
    ranks = reuse(midranks(value_counts(gv, value, weight="n"), value))
    per_group = (
        gv.join(ranks.select(value, "midrank"), value)
        .groupBy(group)
        .agg(F.sum("n").alias("n_i"), F.sum(F.col("n") * F.col("midrank")).alias("rank_sum"))
    )
    n_total = ranks.agg(F.sum("n").cast("double")).scalar()
    ties = ranks.agg(tie_term(ranks)).scalar()
    centre = (n_total + 1) / 2.0
    between = per_group.agg(
        F.count(F.lit(1)).cast("long").alias("k"),
        F.sum(F.col("n_i") * F.pow(F.col("rank_sum") / F.col("n_i") - centre, 2)).alias("ssb"),
    )
    n = F.lit(n_total)
    raw_h = 12.0 / (n * (n + 1)) * F.col("ssb")
    correction = 1.0 - safe_divide(F.lit(ties), n * n * n - n)
    h = F.when((F.col("k") >= 2), safe_divide(raw_h, F.when(correction > 0, correction)))
    return between.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"), "k", h.alias("h")
    ).select(
        "n",
        "k",
        "h",
        chi2_sf(F.col("h"), (F.col("k") - 1).cast("double")).alias("p"),
        safe_divide(F.col("h") - (F.col("k") - 1), (F.col("n") - 1).cast("double")).alias("effect"),
    )


def token_effects(
    df: DataFrame, tokens_col: str, value: str, more_than: int = 5, alpha: float = 0.05
) -> DataFrame:
    """Mann-Whitney U and Cohen's d of ``value`` for rows holding each token against all others.

    Tokens are the untrimmed, non-empty parts of the comma list in
    ``tokens_col``; a null list holds none.  Tokens held by more than
    ``more_than`` rows are tested.  Ranks and the tie term are shared by all
    tokens; the "without" side of each token comes from the global totals, so
    every token is tested in one pass.
    """
    # One scan: counts per (token, value), plus counts per value over all rows
    # under a null token.  Everything else is derived from this small table.
    held = df.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("v"),
        F.explode(
            F.concat(F.array(F.lit(None).cast("string")),
                     F.array_distinct(nonempty_tokens(F.col(tokens_col))))
        ).alias("token"),
    )
    per_value = reuse(held.groupBy("token", "v").agg(F.count(F.lit(1)).alias("c")))
    counts = per_value.where(F.col("token").isNull()).select("v", F.col("c").alias("n"))
    ranks = reuse(midranks(counts, "v").select("v", "midrank", "n"))
    glob = ranks.agg(
        F.sum("n").cast("double").alias("N"),
        F.try_divide(F.sum(F.col("n") * F.col("v")), F.sum("n").cast("double")).alias("M"),
        tie_term(ranks).alias("T"),
    )
    n_total = glob.select("N").scalar()
    mean_all = glob.select("M").scalar()
    ties = glob.select("T").scalar()
    centred_ss = ranks.agg(F.sum(F.col("n") * F.pow(F.col("v") - mean_all, 2))).scalar()

    with_side = (
        per_value.where(F.col("token").isNotNull())
        .join(ranks.select("v", "midrank"), "v")
        .groupBy("token")
        .agg(
            F.sum("c").alias("n1"),
            F.sum(F.col("c") * F.col("v")).alias("sum1"),
            F.sum(F.col("c") * F.pow(F.col("v") - mean_all, 2)).alias("ss1c"),
            F.sum(F.col("c") * F.col("midrank")).alias("r1"),
        )
        .where(F.col("n1") > more_than)
    )
    N = F.lit(n_total)
    n1 = F.col("n1").cast("double")
    n0 = N - n1
    mean1 = F.col("sum1") / n1
    sum_all = F.lit(mean_all) * N
    mean0 = safe_divide(sum_all - F.col("sum1"), n0)
    # Sums of squares around the global mean, turned into within-side sums.
    ss1 = F.col("ss1c") - n1 * F.pow(mean1 - F.lit(mean_all), 2)
    ss0 = (F.lit(centred_ss) - F.col("ss1c")) - n0 * F.pow(mean0 - F.lit(mean_all), 2)
    r0 = N * (N + 1) / 2.0 - F.col("r1")
    u0 = r0 - n0 * (n0 + 1) / 2.0
    s = F.sqrt(n0 * n1 / 12.0 * (N + 1 - safe_divide(F.lit(ties), N * (N - 1))))
    z = safe_divide(F.abs(u0 - n0 * n1 / 2.0) - 0.5, F.when(s > 0, s))
    p = normal_two_sided(z)
    pooled = safe_divide(ss1 + ss0, N - 2)
    d = safe_divide(mean1 - mean0, F.when(pooled > 0, F.sqrt(pooled)))
    out = with_side.select(
        "token",
        F.col("n1").cast("long").alias("n_with"),
        n0.cast("long").alias("n_without"),
        mean1.alias("mean_with"),
        mean0.alias("mean_without"),
        F.when(n0 > 0, u0).alias("u0"),
        F.when(n0 > 0, p).alias("p"),
        F.when((n1 >= 2) & (n0 >= 2), d).alias("d"),
    )
    return out.withColumn("significant", F.coalesce(F.col("p") < alpha, F.lit(False)))
