"""Streaming jobs survive a stop and restart and end equal to the batch jobs."""

from __future__ import annotations

import glob
from collections import Counter
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rehablens.operators.clean import clean_records
from rehablens.operators.collapse import EPISODE_KEY, episodes
from rehablens.operators.revisions import apply_revisions, latest_revisions
from rehablens.sources.export import RECORD_SCHEMA, REVISION_SCHEMA, table_path
from rehablens.streaming import jobs
from rehablens.streaming import changes
from rehablens.streaming.changes import add_up, keep_latest, latest_rows, read_changes, write_batch


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _same_rows(a, b):
    """Equal as multisets of rows (the inputs are small)."""
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def _arrive(df, folder, order_col, parts=3, descending=False):
    """Write ``df`` as ``parts`` files in arrival order; return the list of file folders."""
    w = F.ntile(parts).over(Window.orderBy(F.col(order_col).desc() if descending else F.col(order_col)))
    tagged = df.withColumn("__part", w)
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        tagged.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, part_path, inbox, n):
    """Copy one prepared part into the watched folder as a new file."""
    (data_file,) = glob.glob(os.path.join(part_path, "*.parquet"))
    shutil.copy(data_file, os.path.join(inbox, f"batch-{n}.parquet"))


def test_clean_and_episodes_restart(spark, small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(small, "treatment_records"))
    parts = _arrive(records, f"{root}/parts", "exported_at")
    inbox = f"{root}/inbox"
    os.makedirs(inbox)
    _land(spark, parts[0], inbox, 1)
    q1 = jobs.start_clean_records(spark, inbox, f"{root}/clean", f"{root}/ck_clean")
    q2 = jobs.start_episode_table(spark, inbox, f"{root}/episodes", f"{root}/ck_ep")
    q1.awaitTermination(); q2.awaitTermination()
    _land(spark, parts[1], inbox, 2)
    _land(spark, parts[2], inbox, 3)
    q1 = jobs.start_clean_records(spark, inbox, f"{root}/clean", f"{root}/ck_clean")
    q2 = jobs.start_episode_table(spark, inbox, f"{root}/episodes", f"{root}/ck_ep")
    q1.awaitTermination(); q2.awaitTermination()
    # A third start with nothing new must not repeat rows.
    q1 = jobs.start_clean_records(spark, inbox, f"{root}/clean", f"{root}/ck_clean")
    q1.awaitTermination()
    _same_rows(spark.read.parquet(f"{root}/clean"), clean_records(records))
    streamed = jobs.current_episodes(spark, f"{root}/episodes")
    batch = episodes(clean_records(records))
    _same_rows(streamed.select(*batch.columns), batch)
    assert streamed.select(*EPISODE_KEY).distinct().count() == streamed.count()


def test_treatment_stats_restart(spark, small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(small, "treatment_records"))
    parts = _arrive(records, f"{root}/parts", "entered_at", parts=2, descending=True)
    inbox = f"{root}/inbox"
    os.makedirs(inbox)
    for n, part in enumerate(parts):
        _land(spark, part, inbox, n)
        jobs.start_treatment_stats(spark, inbox, f"{root}/pairs", f"{root}/ck").awaitTermination()
    got = jobs.treatment_stats(latest_rows(spark, f"{root}/pairs", jobs.PAIR_KEY))
    clean = clean_records(records).where(F.col("treatment").isNotNull())
    want = clean.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg("sessions").alias("sessions_mean"),
    )
    g = {r["treatment"]: r for r in got.collect()}
    w = {r["treatment"]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for t in w:
        assert g[t]["n_rows"] == w[t]["n_rows"] and g[t]["n_patients"] == w[t]["n_patients"]
        a, b = g[t]["sessions_mean"], w[t]["sessions_mean"]
        assert (a is None and b is None) or abs(a - b) < 1e-9


def test_merge_revisions_out_of_order_with_restart(spark, small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(small, "treatment_records"))
    revisions = spark.read.schema(REVISION_SCHEMA).parquet(table_path(small, "record_revisions"))
    # Newest revisions arrive first, so older ones must not overwrite them.
    parts = _arrive(revisions, f"{root}/parts", "revised_at", parts=2, descending=True)
    inbox = f"{root}/inbox"
    os.makedirs(inbox)
    jobs.load_current_records(records, f"{root}/records")
    for n, part in enumerate(parts):
        _land(spark, part, inbox, n)
        jobs.start_merge_revisions(spark, inbox, f"{root}/records", f"{root}/ck").awaitTermination()
    got = jobs.current_records(spark, f"{root}/records")
    want = apply_revisions(records, latest_revisions(revisions))
    _same_rows(got.select(*want.columns), want)


def test_latest_rows_match_null_keys_and_repeated_batches(spark, tmp_path):
    table = str(tmp_path / "pairs")
    schema = "treatment string, patient_id long, n_rows long"
    write_batch(spark.createDataFrame([("bel", None, 1), ("bel", 7, 2)], schema), table, 0)
    # An attempt that failed half-way and the one that repeats it.
    write_batch(spark.createDataFrame([("bel", None, 3)], schema), table, 1)
    write_batch(spark.createDataFrame([("bel", None, 3), ("diz", 8, 1)], schema), table, 1)
    rows = {tuple(r) for r in latest_rows(spark, table, ["treatment", "patient_id"]).collect()}
    assert rows == {("bel", None, 3), ("bel", 7, 2), ("diz", 8, 1)}


def test_merged_batches_replace_the_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 3)
    latest, sums = str(tmp_path / "latest"), str(tmp_path / "sums")
    schema, want, total = "k string, n long", {}, {}
    for batch_id, rows in enumerate([[("a", 1)], [("b", 2), (None, 1)], [("a", 3)], [("c", 4)], [("b", 5)], [("a", 6)], [("a", 7)], [("d", 8)]]):
        batch = spark.createDataFrame(rows, schema)
        for _ in range(2):  # the second time as if after a failure
            write_batch(batch, latest, batch_id, keep_latest(["k"]))
            write_batch(batch, sums, batch_id, add_up(["k"]))
        want.update(rows)
        total.update({k: total.get(k, 0) + n for k, n in rows})
        assert dict(map(tuple, latest_rows(spark, latest, ["k"]).collect())) == want
        assert dict(map(tuple, add_up(["k"])(read_changes(spark, sums)).collect())) == total
    assert {r["batch"] for r in read_changes(spark, latest).collect()} == {6, 7}  # all before are merged


def test_episode_stream_writes_equal_rows_once(spark, tmp_path):
    rows = [{"patient_id": p, "treatment": "Masaj", "treatment_duration": "5 Seans"} for p in (1, 1, 1, 2, None)]  # made up
    kinds = {f.name: f.dataType for f in spark.createDataFrame([], RECORD_SCHEMA).schema}
    records = spark.createDataFrame(rows, "patient_id long, treatment string, treatment_duration string")
    source = f"{tmp_path}/records"
    records.select(*[(F.col(c) if c in records.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()]).write.parquet(source)
    jobs.start_episode_table(spark, source, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{tmp_path}/table").collect()
    assert sorted((r.patient_id, r.n) for r in written) == [(1, 3), (2, 1)]
