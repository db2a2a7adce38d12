"""Jobs that help people review the records: who, when, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.collapse import EPISODE_KEY, keys_present, most_counted
from rehablens.operators.conflicts import CONFLICT_KEY
from rehablens.operators.outliers import QUARTILES
from rehablens.operators.ranks import exact_quantiles
from rehablens.operators.revisions import revision_order
from rehablens.plans.common import cleaned, episode_rows, records, revisions
from rehablens.sources.export import SHEET_COLUMNS
from rehablens.storage import materialize


def first_record_per_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first full record behind each diagnosis of an episode key.

    Keys without any diagnosis are left out; a missing diagnosis counts as one
    more value of the others.  The first record is the earliest entered, ties to
    the smallest record_id, so conflicting diagnoses can be read in context.
    """
    clean = cleaned(spark, base_dir)
    rows = clean.where(keys_present(clean, CONFLICT_KEY))
    by = [*CONFLICT_KEY, "diagnoses"]
    rest = [c for c in clean.columns if c not in by]
    first = rows.groupBy(*by).agg(F.min_by(F.struct(*rest), F.struct("entered_at", "record_id")).alias("row"))
    first = materialize(spark, first.select(*by, "row.*"), "first_records")
    diagnosed = first.where("diagnoses IS NOT NULL").select(*CONFLICT_KEY).distinct()
    return first.join(diagnosed, CONFLICT_KEY, "left_semi").select(*clean.columns)


def monthly_episode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes started per treatment and calendar month (UTC), and the latest start in the month.

    An episode starts when its first row was entered.
    """
    clean = cleaned(spark, base_dir)
    starts = clean.where(keys_present(clean, EPISODE_KEY)).groupBy(*EPISODE_KEY).agg(F.min("entered_at").alias("started_at"))
    utc = F.convert_timezone(F.lit(spark.conf.get("spark.sql.session.timeZone")), F.lit("UTC"), F.col("started_at").cast("timestamp_ntz"))
    return starts.groupBy("treatment", F.trunc(utc, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_episodes"), F.max("started_at").alias("last_started_at"))


def patient_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per patient number: treatment load and recorded identity.

    A number shared by several people, such as a placeholder, shows more than
    one sex or blood type.
    """
    clean = cleaned(spark, base_dir).where("patient_id IS NOT NULL")
    once = clean.select("patient_id", "record_id").distinct().groupBy("patient_id").agg(F.count("record_id").alias("n_records"))
    seen = clean.groupBy("patient_id", "sex", "blood_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("entered_at").alias("first"), F.max("entered_at").alias("last"))
    # Few values each: the counts of a value over all pairs fit a small second aggregation.
    sexes = seen.groupBy("patient_id", F.col("sex").alias("value")).agg(F.sum("n").alias("n")).withColumn("part", F.lit("sex"))
    types = seen.groupBy("patient_id", F.col("blood_type").alias("value")).agg(F.sum("n").alias("n")).withColumn("part", F.lit("blood_type"))
    identity = sexes.unionByName(types).groupBy("patient_id").agg(
        *[most_counted("n", "value", F.col("part") == c).alias(c) for c in ("sex", "blood_type")],
        *[F.count(F.when(F.col("part") == c, F.col("value"))).alias(n) for c, n in (("sex", "n_sexes"), ("blood_type", "n_blood_types"))])
    times = seen.groupBy("patient_id").agg(F.min("first").alias("first_entered_at"), F.max("last").alias("last_entered_at"))
    keys = clean.where(keys_present(clean, EPISODE_KEY)).select(*EPISODE_KEY).distinct()
    load = keys.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_episodes"), F.sum("sessions").alias("sessions_planned"))
    return (once.join(times, "patient_id").join(identity, "patient_id").join(load, "patient_id", "left")
            .select("patient_id", "n_records", F.coalesce("n_episodes", F.lit(0)).cast("long").alias("n_episodes"),
                    F.coalesce("sessions_planned", F.lit(0.0)).alias("sessions_planned"), "first_entered_at", "last_entered_at",
                    "sex", "blood_type", "n_sexes", "n_blood_types"))


def revision_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions per record and change type: how many, how long after entry, and what the latest one changed.

    ``n_changed`` counts the sheet columns in which the record's latest
    revision, if an update, differs from the exported record.
    """
    revs = revisions(spark, base_dir).dropDuplicates(["revision_id"])
    of_type = revs.groupBy("record_id", "change_type").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.min("revised_at").alias("first"), F.max("revised_at").alias("last"),
        F.max_by(F.struct("revised_at", "revision_id", *SHEET_COLUMNS), revision_order()).alias("rev"))
    latest = revs.groupBy("record_id").agg(F.max(revision_order()).alias("latest"))
    exported = records(spark, base_dir).dropDuplicates(["record_id"]).select("record_id", "entered_at", F.struct(*SHEET_COLUMNS).alias("old"))
    changed = sum((F.when(F.col(f"rev.{c}").eqNullSafe(F.col(f"old.{c}")), 0).otherwise(1) for c in SHEET_COLUMNS), F.lit(0))
    is_latest = F.struct("rev.revised_at", "rev.revision_id") == F.col("latest")

    def lag_days(at: str):
        return ((F.unix_micros(at) - F.unix_micros("entered_at")) / 86_400_000_000.0)

    return of_type.join(latest, "record_id").join(exported, "record_id", "left").select(
        "record_id", "change_type", "n_revisions", lag_days("first").alias("first_lag_days"), lag_days("last").alias("last_lag_days"),
        is_latest.alias("is_latest"),
        F.when(is_latest & (F.col("change_type") == "U") & F.col("old").isNotNull(), changed).cast("int").alias("n_changed"))


def sessions_by_sex_and_blood_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and quartiles of planned sessions for each sex and blood type."""
    by = ["sex", "blood_type"]
    episodes = materialize(spark, episode_rows(spark, base_dir).where("sex IS NOT NULL AND blood_type IS NOT NULL").select(*by, "sessions"), "sessions")
    means = episodes.groupBy(*by).agg(F.count(F.lit(1)).alias("n_episodes"), F.avg("sessions").alias("sessions_mean"))
    quartiles = exact_quantiles(episodes, "sessions", {"q1": QUARTILES["q1"], "median": 0.5, "q3": QUARTILES["q3"]}, by)
    return means.join(quartiles, by).select(*by, "n_episodes", "sessions_mean", "q1", "median", "q3")
