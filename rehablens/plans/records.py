"""Jobs over the raw export rows: cleaning, profiling and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.clean import (
    FOREIGN_LABEL,
    HOME_LABEL,
    UNKNOWN,
    dedupe_rows,
    nationality_group,
    normalize_columns,
)
from rehablens.operators.conflicts import conflict_summary as summarize_conflicts
from rehablens.operators.conflicts import find_conflicts
from rehablens.operators.profile import category_counts as count_categories
from rehablens.operators.profile import profile_columns as profile
from rehablens.operators.reshape import explode_tokens, pivot_means
from rehablens.plans.common import cleaned, records
from rehablens.sources.export import TEXT_COLUMNS
from rehablens.storage import materialize


def clean_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every exported row and write the cleaned table.

    The export is read with its declared schema.  The treatment name is
    normalised (lower case, single spaces, Latin letters folded to ASCII,
    trimmed) and the side word 'sol' removed; sessions and minutes are the
    first digit runs of the duration texts; n_conditions counts the
    non-blank items of the chronic-condition list.
    """
    return materialize(spark, cleaned(spark, base_dir), "clean_records")


def normalize_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise the six free-text columns of every row (no words removed)."""
    cols = ["treatment", "diagnoses", "body_sites", "department", "allergies", "chronic_conditions"]
    return normalize_columns(records(spark, base_dir).select("record_id", *cols), cols)


def recode_nationality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's nationality grouped as domestic, the four listed foreign countries, or other."""
    return records(spark, base_dir).select(
        "record_id", "nationality", nationality_group(F.col("nationality")).alias("nationality_group")
    )


def dedupe_exact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export with exact repeated rows removed (one copy of each distinct row)."""
    return dedupe_rows(records(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export column's position, type, row count and non-null count."""
    return profile(records(spark, base_dir))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency table of every raw text column, ranked within its column."""
    return count_categories(records(spark, base_dir), TEXT_COLUMNS)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the dirty values: missing keys, unparseable durations, odd ages, repeats."""
    rows = records(spark, base_dir)
    clean = cleaned(spark, base_dir)
    distinct_rows = dedupe_rows(rows).agg(F.count(F.lit(1))).scalar()
    checks = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(F.col("treatment").isNull()).alias("null_treatment"),
        F.count_if(F.col("treatment") == "").alias("empty_treatment"),
        F.count_if(F.col("sessions").isNull()).alias("null_sessions"),
        F.count_if(F.col("minutes").isNull()).alias("null_minutes"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("age") == 0).alias("age_zero"),
        F.count_if(F.col("age") > 120).alias("age_over_120"),
    ).withColumn("repeated_rows", F.col("rows") - distinct_rows)
    names = ["rows", "null_patient_id", "null_treatment", "empty_treatment", "null_sessions",
             "null_minutes", "null_age", "age_zero", "age_over_120", "repeated_rows"]
    return checks.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n"))
                           for c in names]))
    )


def explode_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per chronic-condition token of every row; a missing list reads as unknown."""
    keep = ["record_id", "patient_id", "treatment", "sessions"]
    return explode_tokens(cleaned(spark, base_dir), "chronic_conditions", keep, fill=UNKNOWN)


def explode_conditions_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per chronic-condition token of every row that has a list."""
    keep = ["record_id", "patient_id", "treatment", "sessions"]
    return explode_tokens(cleaned(spark, base_dir), "chronic_conditions", keep)


def _conflicts(spark: SparkSession, base_dir: str, more_than: int) -> DataFrame:
    out = find_conflicts(cleaned(spark, base_dir), more_than)
    return out.select("patient_id", "treatment", "sessions", "diagnoses",
                      F.col("n_diagnoses").cast("long").alias("n_diagnoses"))


def find_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct diagnoses of every episode key that has any diagnosis (threshold above 0)."""
    return _conflicts(spark, base_dir, 0)


def find_true_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode keys recorded with two or more different diagnoses, with each diagnosis."""
    return _conflicts(spark, base_dir, 1)


def conflict_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of episode keys and rows above the conflict thresholds 0 and 1."""
    return summarize_conflicts(cleaned(spark, base_dir))


def approx_distinct_patients(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per cleaned treatment: exact row count and a HyperLogLog estimate of distinct patients.

    The estimate merges small fixed-size sketches, so it needs no shuffle of
    patient ids and stays cheap on the full feed.
    """
    return (
        cleaned(spark, base_dir)
        .where(F.col("treatment").isNotNull())
        .groupBy("treatment")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("patient_id", rsd).cast("long").alias("est_patients"),
        )
    )


def compare_nationality_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sessions per treatment for domestic and foreign patients, treatments given to both."""
    rows = cleaned(spark, base_dir).where(F.col("treatment").isNotNull()).withColumn(
        "nationality_group", nationality_group(F.col("nationality"))
    )
    wide = pivot_means(rows, "treatment", "nationality_group",
                       {HOME_LABEL: "mean_turk", FOREIGN_LABEL: "mean_foreign"}, "sessions")
    return wide.where(F.col("mean_turk").isNotNull() & F.col("mean_foreign").isNotNull())
