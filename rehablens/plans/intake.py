"""Jobs over the clinic workbook uploads and the revision change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.operators.clean import derive_sheet_columns
from rehablens.operators.collapse import episodes
from rehablens.operators.revisions import apply_revisions, latest_revisions, unknown_revisions
from rehablens.plans.common import records, revisions, workbooks
from rehablens.operators.clean import clean_records as clean_rows
from rehablens.sources.export import RECORD_SCHEMA, REVISION_SCHEMA, SHEET_COLUMNS
from rehablens.sources.workbooks import (
    DECODED_SCHEMA,
    OK,
    decode_workbooks,
    quarantine,
    read_workbook_folder,
    sheet_rows,
    small_arrow_batches,
)
from rehablens.storage import new_location, write_table


def decode_to_tables(spark: SparkSession, uploads: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode uploads once into ``path`` (partitioned by status); return rows and quarantine."""
    with small_arrow_batches(spark):
        write_table(decode_workbooks(uploads), path, partition_by=["status"])
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(path)
    return sheet_rows(decoded), quarantine(decoded)


def ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every uploaded workbook's first sheet by header names into sheet rows.

    Rows are written to a table together with the quarantine list of
    unreadable uploads (``status=quarantined``, with workbook_id, file_name
    and the error).  Returns the decoded rows.
    """
    rows, _ = decode_to_tables(spark, workbooks(spark, base_dir), new_location(spark, "intake"))
    return rows


def ingest_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the first sheet of every .xlsx file in a folder, as :func:`ingest_workbooks` does for uploads.

    Rows carry the file's name.  Unreadable files are listed by name in the
    written table (``status=quarantined``).
    """
    path = new_location(spark, "intake-folder")
    with small_arrow_batches(spark):
        write_table(decode_workbooks(read_workbook_folder(spark, folder)), path, partition_by=["status"])
    rows = spark.read.schema(DECODED_SCHEMA).parquet(path).where(F.col("status") == OK)
    return rows.select("file_name", "row_number", *SHEET_COLUMNS)


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinic and reason: how many uploads could not be read, and when the first and last of them came.

    Reasons are 'empty' (no bytes), 'archive' (no complete zip archive, as after a
    broken upload) and 'workbook' (an archive without a readable first sheet).
    """
    uploads = workbooks(spark, base_dir)
    _, unreadable = decode_to_tables(spark, uploads, new_location(spark, "intake"))
    about = uploads.select("workbook_id", "clinic_code", "uploaded_at")
    return unreadable.select("workbook_id", "reason").join(about, "workbook_id").groupBy("clinic_code", "reason").agg(
        F.count_distinct("workbook_id").alias("n_workbooks"), F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"))


def workbook_episode_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes built from the decoded workbook rows, cleaned like the export."""
    rows, _ = decode_to_tables(spark, workbooks(spark, base_dir), new_location(spark, "intake"))
    return episodes(derive_sheet_columns(rows))


def upsert_records(records: DataFrame, revisions: DataFrame, table: str) -> DataFrame:
    """Add records and revisions to the table of current records at ``table``; returns its current rows.

    The table keeps the first row of every record_id and all revisions, and only
    ever grows by what is new.  Readers apply the latest revision of each record.
    So merges can come in any order, and one that is repeated changes nothing.
    ``unknown_revisions`` in the same folder lists the revisions that named no
    known record when they came.
    """
    spark = records.sparkSession

    def stored(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{table}/{name}")

    def add(rows: DataFrame, name: str, schema, key: str) -> None:
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{table}/{name}")  # readable from the start
        new = rows.dropDuplicates([key]).join(stored(name, schema).select(key), key, "left_anti")
        new.select(*schema.fieldNames()).write.mode("append").parquet(f"{table}/{name}")

    add(records, "records", RECORD_SCHEMA, "record_id")
    add(revisions, "revisions", REVISION_SCHEMA, "revision_id")
    known = stored("records", RECORD_SCHEMA)
    add(unknown_revisions(known, revisions), "unknown_revisions", REVISION_SCHEMA, "revision_id")
    return apply_revisions(known, latest_revisions(stored("revisions", REVISION_SCHEMA)))


def merge_record_revisions(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Current state of every record after applying its latest revision.

    The records are upserted into the table at ``table``, or else into a new one
    (see :func:`upsert_records`).
    """
    table = table or new_location(spark, "current_records")
    return upsert_records(records(spark, base_dir), revisions(spark, base_dir), table)


def current_episode_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episode table rebuilt on the current, revised records."""
    recs, revs = records(spark, base_dir), revisions(spark, base_dir)
    current = apply_revisions(recs, latest_revisions(revs))
    return episodes(clean_rows(current.drop("last_revision_id")))
