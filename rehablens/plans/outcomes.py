"""How treatments ended: episodes with the discharge forms filed on their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.clean import clean_records
from rehablens.operators.collapse import episodes
from rehablens.sources.export import read_discharges, read_records, table_path


def latest_discharges(discharges: DataFrame) -> DataFrame:
    """Each record's last filed form: record_id, sessions_attended and outcome, nulls as filed."""
    form = F.max_by(F.struct("sessions_attended", "outcome"), F.struct("filed_at", "discharge_id"))
    return discharges.groupBy("record_id").agg(form.alias("form")).select("record_id", "form.*")


def episodes_with_outcomes(records: DataFrame, discharges: DataFrame) -> DataFrame:
    """The episode table, with sessions attended (mean) and outcome (mode) as its last columns.

    Any other column that the records have beyond the sheet's is carried along before
    them, numbers as means and texts as modes.
    """
    widened = clean_records(records).join(latest_discharges(discharges), "record_id", "left")
    return episodes(widened)


def episode_outcome_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes of the export beside the sessions attended and how the treatment ended."""
    return episodes_with_outcomes(
        read_records(spark, table_path(base_dir, "treatment_records"), added_columns=True),
        read_discharges(spark, table_path(base_dir, "treatment_discharges")))


def attendance(episodes: DataFrame) -> DataFrame:
    """Per treatment: planned and attended sessions over the episodes whose attendance is known."""
    known = F.col("sessions_attended").isNotNull()
    short = (F.col("sessions_attended") < F.col("sessions")).cast("double")
    return episodes.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count("sessions_attended").alias("n_known"),
        F.avg(F.when(known, F.col("sessions"))).alias("planned_mean"),
        F.avg("sessions_attended").alias("attended_mean"),
        F.avg(short).alias("share_short"),
    )


def planned_vs_attended(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the planned sessions patients attend, per treatment."""
    return attendance(episode_outcome_table(spark, base_dir))
