"""Analyses of the episode table.

Each function takes the episode-grain DataFrame and returns one result
table, so the same code serves a standalone job (which builds the episodes
from the export) and the full exploration (which writes the episodes once
and reads them back for every analysis).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehablens.functions.numbers import safe_divide, split_tokens
from rehablens.functions.text import trim_whitespace
from rehablens.operators.clean import AGE_LABELS, UNKNOWN, with_age_band
from rehablens.operators.distributions import (
    box_stats,
    grouped_long,
    histogram,
    kde,
    scatter_points,
    violin,
)
from rehablens.operators.outliers import (
    flag_outliers,
    iqr_fences,
    outlier_rates,
    to_long,
)
from rehablens.operators.pairs import pair_effects
from rehablens.operators.profile import describe_numeric, distinct_counts, group_mean, value_share
from rehablens.operators.ranks import (
    cumulative_counts,
    midranks,
    quantiles_from_cumulative,
    row_numbers,
    value_counts,
)
from rehablens.operators.reshape import melt, multi_hot
from rehablens.operators.stats import (
    correlation_matrix,
    kruskal_wallis,
    pearson_test,
    spearman_test,
    token_effects,
)

KEY = ["treatment", "sessions", "patient_id"]
OUTLIER_COLUMNS = ["age", "sessions", "minutes"]
CORRELATION_COLUMNS = ["age", "minutes", "n_conditions", "sessions"]
CATEGORICAL_EPISODE_COLUMNS = [
    "treatment", "sex", "blood_type", "nationality", "chronic_conditions", "department",
    "allergies", "diagnoses", "body_sites",
]


def age_bands(ep: DataFrame) -> DataFrame:
    return with_age_band(ep).select(*KEY, "age", "age_band", "band_order")


def mean_sessions_by_age_band(ep: DataFrame) -> DataFrame:
    """All six bands in order, empty ones with 0 episodes and a null mean."""
    banded = with_age_band(ep).where(F.col("band_order").isNotNull())
    stats = banded.groupBy("band_order").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg("sessions").alias("sessions_mean")
    )
    bands = ep.sparkSession.createDataFrame(
        [(i + 1, label) for i, label in enumerate(AGE_LABELS)], "band_order int, age_band string"
    )
    return bands.join(F.broadcast(stats), "band_order", "left").select(
        "band_order", "age_band",
        F.coalesce("n_episodes", F.lit(0)).cast("long").alias("n_episodes"),
        "sessions_mean",
    )


def mean_sessions_by_department(ep: DataFrame) -> DataFrame:
    filled = ep.withColumn("department", F.coalesce("department", F.lit(UNKNOWN)))
    return group_mean(filled, ["department"], "sessions")


def mean_sessions_by_condition_count(ep: DataFrame) -> DataFrame:
    return group_mean(ep, ["n_conditions"], "sessions")


def body_site_summary(ep: DataFrame) -> DataFrame:
    """Mean sessions and count per trimmed body-site token; rank by mean, then site."""
    sites = ep.select(
        "sessions",
        F.explode(split_tokens(F.coalesce("body_sites", F.lit(UNKNOWN)))).alias("site"),
    ).withColumn("site", trim_whitespace(F.col("site")))
    summary = sites.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.avg("sessions").alias("sessions_mean")
    )
    return row_numbers(summary, [], [F.asc("sessions_mean"), F.asc("site")], "rank")


def box_stats_sessions(ep: DataFrame) -> DataFrame:
    banded = with_age_band(ep)
    long = grouped_long(
        banded,
        "sessions",
        {
            "all": F.lit("all"),
            "age_band": F.col("age_band"),
            "sex": F.col("sex"),
            "department": F.coalesce("department", F.lit(UNKNOWN)),
            "blood_type": F.col("blood_type"),
        },
    )
    return box_stats(long)


def sessions_histogram(ep: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(ep, "sessions", bins)


def sessions_density(ep: DataFrame) -> DataFrame:
    return kde(ep, "sessions", grid=200, hist_bins=30)


def violin_by_condition_count(ep: DataFrame) -> DataFrame:
    return violin(ep, "n_conditions", "sessions", grid=100)


def scatter(ep: DataFrame) -> DataFrame:
    return scatter_points(ep, "sessions", {"age": "age", "minutes": "minutes"})


def multi_hot_conditions(ep: DataFrame) -> DataFrame:
    return multi_hot(ep, KEY, "chronic_conditions")


def midranks_sessions(ep: DataFrame) -> DataFrame:
    return midranks(value_counts(ep, "sessions"), "sessions").select("sessions", "n", "midrank")


def correlations(ep: DataFrame) -> DataFrame:
    return correlation_matrix(ep, CORRELATION_COLUMNS)


def pearson_minutes_sessions(ep: DataFrame) -> DataFrame:
    return pearson_test(ep, "minutes", "sessions")


def spearman_minutes_sessions(ep: DataFrame) -> DataFrame:
    return spearman_test(ep, "minutes", "sessions")


def iqr_outliers(ep: DataFrame) -> DataFrame:
    long = to_long(ep, KEY, OUTLIER_COLUMNS)
    fences = iqr_fences(long)
    flagged = flag_outliers(long, fences.select("column", "lower", "upper"))
    return flagged.where("is_outlier").select(*KEY, "column", "value", "lower", "upper")


def outlier_rates_of(ep: DataFrame) -> DataFrame:
    long = to_long(ep, KEY, OUTLIER_COLUMNS)
    return outlier_rates(long, iqr_fences(long), OUTLIER_COLUMNS).select(
        "column", "n", "lower", "upper", "n_outliers", "pct"
    )


def approx_outlier_rates(ep: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Outlier rates with quartiles from ``percentile_approx`` (rank error about 1/accuracy)."""
    long = to_long(ep, [], OUTLIER_COLUMNS)
    q = long.groupBy("column").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("qs")
    )
    iqr = F.col("qs")[1] - F.col("qs")[0]
    fences = q.select(
        "column", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"),
        (F.col("qs")[0] - 1.5 * iqr).alias("lower"), (F.col("qs")[1] + 1.5 * iqr).alias("upper"),
    )
    return outlier_rates(long, fences, OUTLIER_COLUMNS)


def approx_sessions_quantiles(ep: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per treatment: episode count and approximate quartiles of sessions (values that occur)."""
    return ep.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sessions", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    ).select("treatment", "n", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"),
             F.col("qs")[2].alias("q75"))


def sessions_quantiles_by_treatment(ep: DataFrame) -> DataFrame:
    vc = value_counts(ep, "sessions", ["treatment"])
    q = quantiles_from_cumulative(
        cumulative_counts(vc, "sessions", ["treatment"]), "sessions",
        {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["treatment"],
    )
    return q.select("treatment", F.col("n_values").cast("long").alias("n"), "q25", "q50", "q75")


def kruskal_department(ep: DataFrame) -> DataFrame:
    filled = ep.withColumn("department", F.coalesce("department", F.lit(UNKNOWN)))
    return kruskal_wallis(filled, "department", "sessions")


def condition_effects(ep: DataFrame) -> DataFrame:
    return token_effects(ep, "chronic_conditions", "sessions", more_than=5, alpha=0.05)


def condition_pair_effects(ep: DataFrame) -> DataFrame:
    return pair_effects(ep, "chronic_conditions", "sessions", more_than=5)


def top_effects(effects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` significant conditions with the largest ``|d|`` (null last, ties by token)."""
    sig = effects.where("significant")
    order = [F.abs("d").desc_nulls_last(), F.asc("token")]
    # An ordered limit keeps the k best per task before merging; only those k are ranked.
    top = sig.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "token", "p", "d", "mean_without", "mean_with"
    )


def top_condition_effects(ep: DataFrame) -> DataFrame:
    return top_effects(condition_effects(ep))


def top_effects_long(ep: DataFrame) -> DataFrame:
    return effects_long(top_condition_effects(ep))


def effects_long(top: DataFrame) -> DataFrame:
    """One row per condition and mean, for a grouped bar chart."""
    return melt(top.select("token", "mean_without", "mean_with"), ["token"],
                ["mean_without", "mean_with"])


def describe(ep: DataFrame) -> DataFrame:
    return describe_numeric(ep, CORRELATION_COLUMNS)


def distinct_counts_of(ep: DataFrame) -> DataFrame:
    filled = ep.withColumn("department", F.coalesce("department", F.lit(UNKNOWN)))
    return distinct_counts(filled, CATEGORICAL_EPISODE_COLUMNS)


def sessions_share_15(ep: DataFrame) -> DataFrame:
    return value_share(ep, "sessions", 15.0)


def treatment_profile(ep: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per treatment: counts, session moments and quartiles, share at 15, anomalies."""
    base = ep.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg("sessions").alias("sessions_mean"),
        F.stddev_samp("sessions").alias("sessions_std"),
        safe_divide(F.count_if(F.col("sessions") == 15).cast("double"), F.count(F.lit(1))).alias("share_15"),
        F.avg("minutes").alias("minutes_mean"),
    )
    vc = value_counts(ep, "sessions", ["treatment"])
    q = quantiles_from_cumulative(
        cumulative_counts(vc, "sessions", ["treatment"]), "sessions",
        {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["treatment"],
    ).drop("n_values")
    n_anom = anomalies.groupBy("treatment").agg(F.count(F.lit(1)).alias("n_anom"))
    return (
        base.join(q, "treatment", "left")
        .join(n_anom, "treatment", "left")
        .select(
            "treatment", "n_episodes", "n_patients", "sessions_mean", "sessions_std",
            "q1", "median", "q3", "share_15", "minutes_mean",
            F.when(F.col("n_episodes") > 10, F.coalesce("n_anom", F.lit(0)))
            .cast("long").alias("n_anomalies"),
        )
    )
