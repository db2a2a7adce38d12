"""Shared inputs of the jobs: the cleaned export rows and the episode table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rehablens.operators.clean import clean_records as clean_rows
from rehablens.operators.collapse import episodes, model_grain
from rehablens.sources.export import (
    read_records,
    read_revisions,
    read_workbooks,
    table_path,
)
from rehablens.storage import materialize


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, table_path(base_dir, "treatment_records"))


def revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_revisions(spark, table_path(base_dir, "record_revisions"))


def workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_workbooks(spark, table_path(base_dir, "intake_workbooks"))


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned export rows (not written)."""
    return clean_rows(records(spark, base_dir))


def episode_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode-grain table (not written)."""
    return episodes(records(spark, base_dir), clean_rows)


def written_episode_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode table written once and read back, for jobs that read their episodes more than once.

    A job that joins per-treatment statistics back to the episodes, or takes
    several quantiles, would otherwise clean and collapse the export once per
    branch of its plan.
    """
    return materialize(spark, episode_rows(spark, base_dir), "episodes")


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-grain table (not written)."""
    return model_grain(records(spark, base_dir), clean_rows)
