"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables.  Its result is written as Parquet and read
back before the next stage starts, so a lost executor costs one stage's tasks
at most.  A stage sends Python workers a few documents at a time, however it is
called, so their memory doesn't depend on the session's settings.  All stages but the last return the columns of ``documents``, whatever
their names; the last one returns the packed token ids.  Null and empty texts pass
through as the stages' operators say, repeated rows are documents of their own, and an
empty table gives an empty result.

    python corpus_pipeline.py FOLDER_WITH_TABLES
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.llm.line_templates import without_recurring_lines
from rehablens.llm.near_duplicates import near_duplicates
from rehablens.llm.packing import pack_documents
from rehablens.llm.privacy import sanitise
from rehablens.llm.quality import fit_quality, with_score
from rehablens.llm.tokens import tokenizer_path
from rehablens.llm.workers import batches_of, ship_code
from rehablens.storage import materialize


#: Documents that a Python worker gets at a time; a longer one comes alone.
BATCH_SIZE = "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """The stage with its result written: batches are limited while it runs, not when its caller reads it."""

    @wraps(stage)
    def written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with batches_of(spark, BATCH_SIZE):
            return materialize(spark, stage(spark, docs, sf_dir), stage.__name__.replace("_", "-"))

    return written


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a stage has changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def _with_texts_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with all but the id and text packed away while a stage works."""
    return changed.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_own")[c].alias(c) for c in docs.columns])


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns as one, so that no name can clash with an operator's."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(True).alias("_")).alias("_own"))


@_in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from the quality labels rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_texts_of(docs, with_score(_packed(docs), model).where("score >= 0.3"))


@_in_small_batches
def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return _counted(_with_texts_of(docs, without_recurring_lines(_packed(docs))))


@_in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 percent of its five-word shingles.

    Rows with an id that occurs more than once stay or go together.
    """
    kept = materialize(spark, near_duplicates(docs).where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(kept, "doc_id", "left_anti").select(*docs.columns)


@_in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it."""
    return _counted(sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 4096; ``ids`` holds each piece's tokens.

    The pieces are written in small batches; placing them sends workers nothing but lengths.
    """
    with batches_of(spark, BATCH_SIZE):
        return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    ship_code(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return materialize(spark, docs, "packed-sequences")


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().agg(
        F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
