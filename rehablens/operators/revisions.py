"""Applying the revision change feed to the exported records.

The latest revision of a record is the greatest ``(revised_at,
revision_id)``; picking it is a ``max_by`` aggregation, which is combined
map-side, commutative and idempotent.  The result therefore does not depend
on the order in which revisions arrive, and re-applying a batch changes
nothing, which is what makes the streaming upsert safe to replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehablens.sources.export import SHEET_COLUMNS

RECORD_OUTPUT = (
    ["record_id"] + SHEET_COLUMNS + ["entered_at", "exported_at", "last_revision_id"]
)


def revision_order(revised_at: str = "revised_at", revision_id: str = "revision_id"):
    """Ordering key of revisions: later time first, then greater id."""
    return F.struct(F.col(revised_at), F.col(revision_id))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per record_id: its latest revision (repeats of a revision count once)."""
    payload = F.struct(
        F.col("revision_id"), F.col("revised_at"), F.col("change_type"),
        *[F.col(c) for c in SHEET_COLUMNS],
    )
    latest = revisions.groupBy("record_id").agg(
        F.max_by(payload, revision_order()).alias("rev")
    )
    return latest.select("record_id", "rev.*")


def apply_revisions(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Current records: updated by their latest 'U', removed by a latest 'D'.

    ``records`` may hold exact repeats; they count once.  Records without a
    revision pass unchanged with a null ``last_revision_id``.
    """
    base = records.dropDuplicates(["record_id"])
    rev = latest.select(
        "record_id",
        F.col("revision_id").alias("__rev_id"),
        F.col("change_type").alias("__type"),
        *[F.col(c).alias(f"__new_{c}") for c in SHEET_COLUMNS],
    )
    joined = base.join(rev, "record_id", "left")
    updated = F.col("__type") == "U"
    cols = {c: F.when(updated, F.col(f"__new_{c}")).otherwise(F.col(c)) for c in SHEET_COLUMNS}
    out = (
        joined.where(F.col("__type").isNull() | (F.col("__type") != "D"))
        .withColumns(cols)
        .withColumn("last_revision_id", F.col("__rev_id"))
    )
    return out.select(*RECORD_OUTPUT)


def unknown_revisions(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Revisions naming a record_id that is not in the records (repeats once)."""
    known = records.select("record_id")
    return revisions.dropDuplicates(["revision_id"]).join(known, "record_id", "left_anti")
