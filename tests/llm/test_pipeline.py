"""The pipeline on odd rows and on columns that share names with what its stages compute."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from rehablens.llm.packing import pack_pieces
from rehablens.llm.workers import BATCH_SETTING, batches_of
from rehablens.storage import materialize

CLASHING = ["quality", "score", "n_dropped", "terms", "kept", "ids", "_lines"]


def test_columns_with_clashing_names_survive(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({c: F.concat(F.lit("own "), F.col("doc_id")) for c in CLASHING})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.ship_code(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(spark, stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.where(F.greatest(*[F.col(c) != F.concat(F.lit("own "), F.col("doc_id")) for c in CLASHING])).count() == 0
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).toPandas().sort_values(["sequence_id", "offset"])
    assert all(len(r.ids) == 4 * r.length for r in packed.itertuples())
    sequences = packed.groupby("sequence_id").length
    assert sequences.sum().max() <= 4096 and (packed.offset == sequences.cumsum() - packed.length).all()
    assert np.isin(packed.doc_id.unique(), [r.doc_id for r in docs.select("doc_id").collect()]).all()


def test_no_documents(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_batches_are_limited_within_the_block_only(spark):
    before = spark.conf.get(BATCH_SETTING)
    rows = spark.range(1000).select(F.repeat(F.lit("x"), 1000).alias("text")).coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    with batches_of(spark, "100k"):
        assert 1 < max(r.n for r in rows.mapInArrow(sizes, "n long").collect()) < 200
    assert spark.conf.get(BATCH_SETTING) == before


def test_a_stage_limits_batches_however_it_is_called(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    monkeypatch.setattr(corpus_pipeline, "BATCH_SIZE", "100k")
    monkeypatch.setattr(corpus_pipeline, "sanitise", lambda docs: docs.mapInArrow(sizes, "n long"))
    rows = spark.range(1000).select(F.repeat(F.lit("x"), 1000).alias("text")).coalesce(1)
    stage = dict(corpus_pipeline.STAGES)["personal data"]
    assert 1 < max(r.n for r in stage(spark, rows, "").collect()) < 200


def test_placing_pieces_sends_workers_no_token_ids(spark, capsys):
    pieces = spark.range(50).select("id", (F.col("id") + 1).alias("length"), F.lit(b"ids").alias("ids"))
    placed = pack_pieces(pieces, ["id"], capacity=64)
    placed.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython [place(length" in plan and "MapInArrow" not in plan
    assert {r.ids for r in placed.collect()} == {b"ids"}
