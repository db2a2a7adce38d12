"""The whole exploratory analysis of treatment durations as one job.

The cleaned rows and the episode table are written once and read back, so
every analysis reads compact Parquet instead of recomputing the collapse;
each named result is written as its own table under one run folder, and
the job returns an index of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.clean import UNKNOWN, nationality_group
from rehablens.operators.collapse import episodes
from rehablens.operators.conflicts import find_conflicts
from rehablens.operators.profile import describe_numeric, profile_columns
from rehablens.operators.reshape import explode_tokens
from rehablens.plans import analysis as A
from rehablens.plans.common import cleaned
from rehablens.plans.episodes import anomalies_of
from rehablens.plans.records import FOREIGN_LABEL, HOME_LABEL, pivot_means
from rehablens.storage import materialize, new_location, write_table


def explore(clean: DataFrame, episode_table: DataFrame) -> dict[str, DataFrame]:
    """Named result tables of the analysis, from the cleaned rows and the episodes."""
    ep = episode_table
    spark = ep.sparkSession
    # Read by several result tables: written once.
    anomalies = materialize(spark, anomalies_of(ep), "anomalies")
    effects = materialize(spark, A.condition_effects(ep), "condition_effects")
    top = materialize(spark, A.top_effects(effects), "top_condition_effects")
    keep = ["record_id", "patient_id", "treatment", "sessions"]
    cohorts = clean.where(F.col("treatment").isNotNull()).withColumn(
        "nationality_group", nationality_group(F.col("nationality"))
    )
    return {
        "profile_columns": profile_columns(clean),
        "describe_records": describe_numeric(clean, ["age", "sessions", "minutes", "n_conditions"]),
        "describe_numeric": A.describe(ep),
        "conflicts": find_conflicts(clean, 0),
        "correlation_matrix": A.correlations(ep),
        "outlier_rates": A.outlier_rates_of(ep),
        "iqr_outliers": A.iqr_outliers(ep),
        "episode_anomalies": anomalies,
        "box_stats_sessions": A.box_stats_sessions(ep),
        "sessions_histogram": A.sessions_histogram(ep),
        "sessions_density": A.sessions_density(ep),
        "sessions_share_15": A.sessions_share_15(ep),
        "kruskal_department": A.kruskal_department(ep),
        "mean_sessions_by_department": A.mean_sessions_by_department(ep),
        "mean_sessions_by_condition_count": A.mean_sessions_by_condition_count(ep),
        "episodes_by_blood_type": ep.groupBy("blood_type").agg(F.count("*").alias("n_episodes")),
        "condition_effects": effects,
        "top_condition_effects": top,
        "top_effects_long": A.effects_long(top),
        "scatter_points": A.scatter(ep),
        "mean_sessions_by_age_band": A.mean_sessions_by_age_band(ep),
        "violin_by_condition_count": A.violin_by_condition_count(ep),
        "explode_conditions_present": explode_tokens(clean, "chronic_conditions", keep),
        "explode_conditions": explode_tokens(clean, "chronic_conditions", keep, fill=UNKNOWN),
        "compare_nationality_cohorts": pivot_means(
            cohorts, "treatment", "nationality_group",
            {HOME_LABEL: "mean_turk", FOREIGN_LABEL: "mean_foreign"}, "sessions",
        ).where(F.col("mean_turk").isNotNull() & F.col("mean_foreign").isNotNull()),
        "pearson_minutes_sessions": A.pearson_minutes_sessions(ep),
        "spearman_minutes_sessions": A.spearman_minutes_sessions(ep),
        "body_site_summary": A.body_site_summary(ep),
        "treatment_profile": A.treatment_profile(ep, anomalies),
    }


def explore_treatments(spark: SparkSession, base_dir: str, concurrent_writes: int = 4) -> DataFrame:
    """Run the whole analysis; write every result table and return ``(name, location, rows)``.

    The result tables are independent of each other, so up to
    ``concurrent_writes`` of them are written at once, as concurrent Spark
    jobs submitted from separate threads; the cluster then runs the tasks
    of several small analyses side by side.
    """
    run = new_location(spark, "explore")
    write_table(cleaned(spark, base_dir), f"{run}/clean_records")
    clean = spark.read.parquet(f"{run}/clean_records")
    write_table(episodes(clean), f"{run}/episode_table")
    ep = spark.read.parquet(f"{run}/episode_table")

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        path = f"{run}/{name}"
        write_table(df, path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=concurrent_writes) as pool:
        index = list(pool.map(write, explore(clean, ep).items()))
    return spark.createDataFrame(index, "name string, location string, rows long")
