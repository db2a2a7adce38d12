"""Continuous versions of the cleaning, episode, statistics, revision and intake jobs.

Each job reads its input as a stream of arriving files and keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
point without losing or repeating rows:

* cleaned rows and decoded workbooks go to Parquet file sinks, which commit
  each micro-batch exactly once;
* the episode table is kept as counts that add up: every batch writes how often each of
  its different rows occurs, and means and modes are taken on reading;
* the per-treatment statistics are a streaming aggregation in update mode whose
  changed rows are written by batch number;
* revisions are written by batch number next to the exported records, and the
  latest by ``(revised_at, revision_id)`` wins whatever the arrival order.

The ``start_*`` functions take explicit source, table and checkpoint paths
and return the running query; the ``stream_*`` functions run a job over a
folder of tables until all present input is processed (``availableNow``)
and return the resulting table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rehablens.operators.clean import CLEAN_RECORD_COLUMNS, clean_records
from rehablens.operators.collapse import (
    EPISODE_KEY,
    EPISODE_MEANS,
    MODE_COLUMNS,
    collapse_records,
    keys_present,
)
from rehablens.operators.revisions import apply_revisions, latest_revisions, unknown_revisions
from rehablens.sources.export import RECORD_SCHEMA, REVISION_SCHEMA, WORKBOOK_SCHEMA, table_path
from rehablens.sources.workbooks import DECODED_SCHEMA, decode_workbooks, quarantine, sheet_rows
from rehablens.storage import new_location, storage_root
from rehablens.streaming.changes import add_up, keep_latest, latest_rows, read_changes, start_table, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_glob(path: str) -> str:
    """Source path as a one-alternative glob, so it may name one file or a folder of files."""
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 16) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_glob(path))
    )


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (spills to disk) unless the user has set a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(key) and "HDFSBacked" in (spark.conf.get(key, None) or "HDFSBacked"):
        spark.conf.set(key, ROCKSDB)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Cleaned rows -----------------------------------------------------------------


def start_clean_records(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned export rows to a Parquet table, exactly once per input row."""
    storage_root(spark)
    rows = clean_records(read_stream(spark, source, RECORD_SCHEMA))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def stream_clean_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the export as a stream of files; return the appended cleaned table."""
    root = new_location(spark, "stream_clean_records")
    _finish(start_clean_records(spark, table_path(base_dir, "treatment_records"),
                                f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*CLEAN_RECORD_COLUMNS)


# Episode table ----------------------------------------------------------------


#: What tells the counted rows of the episode table apart.
COUNTED = [*EPISODE_KEY, *EPISODE_MEANS, *MODE_COLUMNS]


def start_episode_table(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the episode table: every batch adds the counts of its rows.

    A late row adds to its episode however long ago the episode was first written.
    No row of the table grows with an episode's texts, and no state is kept besides it.
    """
    storage_root(spark)

    def count(rows: DataFrame) -> DataFrame:
        return rows.where(keys_present(rows, EPISODE_KEY)).groupBy(*COUNTED).agg(F.count(F.lit(1)).alias("n"))

    rows = clean_records(read_stream(spark, source, RECORD_SCHEMA))
    start_table(spark, table, count(spark.createDataFrame([], rows.schema)).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(count(batch), table, batch_id, add_up(COUNTED))

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_episodes(spark: SparkSession, table: str) -> DataFrame:
    """The episode table after all batches so far."""
    return collapse_records(read_changes(spark, table), EPISODE_KEY, EPISODE_MEANS, MODE_COLUMNS, times="n").select(
        *EPISODE_KEY, *EPISODE_MEANS, *MODE_COLUMNS)


def stream_episode_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the episode table incrementally from the export stream; return it."""
    root = new_location(spark, "stream_episode_table")
    _finish(start_episode_table(spark, table_path(base_dir, "treatment_records"),
                                f"{root}/table", f"{root}/checkpoint"))
    return current_episodes(spark, f"{root}/table")


# Per-treatment statistics ---------------------------------------------------------


PAIR_KEY = ["treatment", "patient_id"]


def start_treatment_stats(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per (treatment, patient) row counts and session sums.

    Keeping one small row per pair, rather than per treatment, makes the
    distinct-patient count exact and leaves no hot aggregation key: a patient
    with many rows is one pair per treatment.
    """
    storage_root(spark)
    _use_rocksdb(spark)
    clean = clean_records(read_stream(spark, source, RECORD_SCHEMA)).where(
        F.col("treatment").isNotNull()
    )
    pairs = clean.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sessions").alias("sessions_sum"),
        F.count("sessions").alias("sessions_n"),
    )
    start_table(spark, table, pairs.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id, keep_latest(PAIR_KEY))

    writer = pairs.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def treatment_stats(pairs: DataFrame) -> DataFrame:
    """Per treatment: rows, distinct non-null patients and mean sessions, from the pair table."""
    return pairs.groupBy("treatment").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("patient_id").cast("long").alias("n_patients"),
        F.try_divide(F.sum("sessions_sum"), F.sum("sessions_n")).alias("sessions_mean"),
    )


def stream_treatment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-treatment counts and mean sessions over the export stream."""
    root = new_location(spark, "stream_treatment_stats")
    _finish(start_treatment_stats(spark, table_path(base_dir, "treatment_records"),
                                  f"{root}/pairs", f"{root}/checkpoint"))
    return treatment_stats(latest_rows(spark, f"{root}/pairs", PAIR_KEY))


# Revisions ----------------------------------------------------------------------

def load_current_records(records: DataFrame, table: str) -> None:
    """Seed the current-records table with the exported records (repeats of a record once)."""
    records.dropDuplicates(["record_id"]).write.mode("overwrite").parquet(f"{table}/exported")


def start_merge_revisions(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write arriving revisions next to the exported records, the latest per record and batch.

    Which revision of a record is the latest depends on the revisions alone, so
    they may arrive in any order, and a delete outlives older updates that
    arrive after it.
    """
    storage_root(spark)
    start_table(spark, f"{table}/revisions", REVISION_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_revisions(batch), f"{table}/revisions", batch_id)

    writer = read_stream(spark, source, REVISION_SCHEMA).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _exported_and_revisions(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(RECORD_SCHEMA).parquet(f"{table}/exported"),
            spark.read.schema(REVISION_SCHEMA).parquet(f"{table}/revisions"))


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of a current-records table after the latest revision of each."""
    exported, revisions = _exported_and_revisions(spark, table)
    return apply_revisions(exported, latest_revisions(revisions))


def unknown_record_revisions(spark: SparkSession, table: str) -> DataFrame:
    """The latest revisions that name a record the export does not have."""
    exported, revisions = _exported_and_revisions(spark, table)
    return unknown_revisions(exported, latest_revisions(revisions))


def stream_merge_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed the current records from the export, stream the revisions in, return the result."""
    table = new_location(spark, "stream_merge_revisions")
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(base_dir, "treatment_records"))
    load_current_records(records, table)
    _finish(start_merge_revisions(spark, table_path(base_dir, "record_revisions"), table, f"{table}/checkpoint"))
    return current_records(spark, table)


# Workbooks ------------------------------------------------------------------------


def start_ingest_workbooks(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode arriving uploads into a Parquet table partitioned by status (rows or quarantine)."""
    storage_root(spark)
    uploads = read_stream(spark, source, WORKBOOK_SCHEMA, files_per_batch=4)
    decoded = decode_workbooks(uploads)
    writer = (
        decoded.writeStream.format("parquet").partitionBy("status")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def stream_ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the uploads as a stream; return the decoded sheet rows."""
    root = new_location(spark, "stream_ingest_workbooks")
    _finish(start_ingest_workbooks(spark, table_path(base_dir, "intake_workbooks"),
                                   f"{root}/decoded", f"{root}/checkpoint"))
    return sheet_rows(spark.read.schema(DECODED_SCHEMA).parquet(f"{root}/decoded"))


def stream_quarantine(spark: SparkSession, decoded_table: str) -> DataFrame:
    """Quarantined uploads recorded by :func:`start_ingest_workbooks`."""
    return quarantine(spark.read.parquet(decoded_table))
