"""Jobs at episode grain: the episode table and what is computed from it.

An episode is one patient, one cleaned treatment name and one planned
session count.  Each job takes the folder holding the source tables and
returns a DataFrame; jobs whose result is meant for reuse also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.outliers import group_anomalies, group_deviation, group_stats
from rehablens.plans import analysis as A
from rehablens.plans.common import episode_rows, written_episode_rows
from rehablens.storage import materialize

ANOMALY_MEANS = {
    "minutes_mean": "minutes",
    "age_mean": "age",
    "n_conditions_mean": "n_conditions",
}


def episode_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the episode table for the analysis jobs and return it.

    Rows with a null treatment, sessions or patient are dropped; numbers are
    averaged and each text column takes its most frequent value.
    """
    return materialize(spark, episode_rows(spark, base_dir), "episode_table")


def anomalies_of(episodes: DataFrame) -> DataFrame:
    """Episodes unusually long or short for their treatment (see :func:`episode_anomalies`)."""
    out = group_anomalies(episodes, "treatment", "sessions", ANOMALY_MEANS, more_than=10)
    return out.select(
        "treatment", "sessions", "patient_id", "age", "minutes", "n_conditions",
        "sessions_mean", "sessions_std", "minutes_mean", "age_mean", "n_conditions_mean",
        "diff", "ratio", "zscore",
    )


def episode_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes whose planned sessions stand out within their treatment.

    Among treatments with more than ten episodes, keep the episodes whose
    z-score of sessions exceeds 3 in absolute value or whose sessions are
    more than twice the treatment mean.
    """
    return anomalies_of(written_episode_rows(spark, base_dir))


def frequent_treatments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatments with more than ten episodes and their episode counts."""
    counts = episode_rows(spark, base_dir).groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_episodes")
    )
    return counts.where(F.col("n_episodes") > 10)


def treatment_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per frequent treatment: session mean and spread, and mean minutes, age, conditions."""
    stats = group_stats(episode_rows(spark, base_dir), "treatment", "sessions", ANOMALY_MEANS)
    return stats.where(F.col("n_episodes") > 10).select(
        "treatment", "n_episodes", "sessions_mean", "sessions_std",
        "minutes_mean", "age_mean", "n_conditions_mean",
    )


def group_deviation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every episode against its own treatment's session mean and spread."""
    out = group_deviation(written_episode_rows(spark, base_dir), "treatment", "sessions")
    return out.select(
        "treatment", "sessions", "patient_id", "sessions_mean", "sessions_std",
        "diff", "ratio", "zscore",
    )


def _on_episodes(analysis, doc: str, rereads: bool = False):
    """A job running ``analysis`` on the episodes; written first when it reads them more than once."""
    source = written_episode_rows if rereads else episode_rows

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return analysis(source(spark, base_dir))

    job.__name__ = analysis.__name__
    job.__doc__ = doc
    return job


age_bands = _on_episodes(A.age_bands, "Each episode's mean age placed in the six right-closed age bands.")
mean_sessions_by_age_band = _on_episodes(
    A.mean_sessions_by_age_band, "Mean planned sessions per age band, all six bands listed.")
mean_sessions_by_department = _on_episodes(
    A.mean_sessions_by_department, "Mean planned sessions per department; unknown is its own group.")
mean_sessions_by_condition_count = _on_episodes(
    A.mean_sessions_by_condition_count, "Mean planned sessions per mean chronic-condition count.")
body_site_summary = _on_episodes(
    A.body_site_summary, "Mean planned sessions and count per treated body site, ranked by mean.",
    rereads=True)
box_stats_sessions = _on_episodes(
    A.box_stats_sessions, "Box-plot numbers of sessions overall and by age band, sex, department, blood type.",
    rereads=True)
sessions_histogram = _on_episodes(A.sessions_histogram, "Thirty equal-width bin counts of sessions.")
sessions_density = _on_episodes(
    A.sessions_density, "Gaussian kernel density of sessions on 200 points, also scaled to the histogram.")
violin_by_condition_count = _on_episodes(
    A.violin_by_condition_count, "Per condition count: a density of sessions on 100 points and quartiles.",
    rereads=True)
scatter_points = _on_episodes(A.scatter, "Weighted scatter points of sessions against age and minutes.")
multi_hot_conditions = _on_episodes(
    A.multi_hot_conditions, "Sparse indicator rows of chronic-condition tokens against a sorted vocabulary.",
    rereads=True)
midranks_sessions = _on_episodes(A.midranks_sessions, "Midranks of sessions over all episodes.")
correlation_matrix = _on_episodes(
    A.correlations, "Pairwise-complete Pearson correlations of age, minutes, condition count, sessions.")
pearson_minutes_sessions = _on_episodes(
    A.pearson_minutes_sessions, "Pearson correlation of minutes with sessions and its p-value.")
spearman_minutes_sessions = _on_episodes(
    A.spearman_minutes_sessions, "Spearman correlation of minutes with sessions and its p-value.")
iqr_outliers = _on_episodes(
    A.iqr_outliers, "Episodes whose age, sessions or minutes lie outside that column's 1.5 IQR fences.",
    rereads=True)
outlier_rates = _on_episodes(
    A.outlier_rates_of, "Percentage of outlying age, sessions and minutes values by the 1.5 IQR rule.",
    rereads=True)
approx_outlier_rates = _on_episodes(
    A.approx_outlier_rates, "Outlier percentages with approximate quartiles, for very large inputs.",
    rereads=True)
approx_sessions_quantiles = _on_episodes(
    A.approx_sessions_quantiles, "Approximate quartiles of sessions per treatment.")
sessions_quantiles_by_treatment = _on_episodes(
    A.sessions_quantiles_by_treatment, "Exact interpolated quartiles of sessions per treatment.")
kruskal_department = _on_episodes(
    A.kruskal_department, "Tie-corrected Kruskal-Wallis test of sessions across departments.")
condition_effects = _on_episodes(
    A.condition_effects, "Mann-Whitney test and Cohen's d of sessions for each chronic condition.")
condition_pair_effects = _on_episodes(
    A.condition_pair_effects, "Mean sessions of episodes with both of two chronic conditions, only one, or neither.")
top_condition_effects = _on_episodes(
    A.top_condition_effects, "The five significant conditions with the largest absolute effect.")
top_effects_long = _on_episodes(
    A.top_effects_long, "The top five condition effects as long rows for a grouped bar chart.")
describe_numeric = _on_episodes(
    A.describe, "Count, mean, std, min, quartiles and max of each numeric episode column.",
    rereads=True)
distinct_counts = _on_episodes(
    A.distinct_counts_of, "Exact distinct values of each categorical episode column.")
sessions_share_15 = _on_episodes(A.sessions_share_15, "Share of episodes planned at exactly 15 sessions.")


def treatment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per treatment, including its number of anomalous episodes."""
    ep = written_episode_rows(spark, base_dir)
    return A.treatment_profile(ep, anomalies_of(ep))
