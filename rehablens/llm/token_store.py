"""Token ids of a corpus as compressed blocks in ascending document order.

A store is a folder of two Parquet tables.  ``frequencies`` holds how often
each token occurs in the whole corpus; every block is coded with the one table
made from it.  ``blocks`` holds one row per block: its documents' ids and token
counts, the coded words, checkpoints from which parts of a block decode on
their own, and a CRC-32 of the block's ids, which the reader checks.  Blocks
are independent, so as many tasks as there are blocks can read a store, and a
reader that wants one document decodes one block at most.

Null texts count as empty and hold only the end token.  Rows with equal
document ids are kept each.  An empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rehablens.llm import ans
from rehablens.llm.tokens import piece_encoder, shared_file, text_groups, tokenizer_path
from rehablens.storage import new_location, write_table

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 22

BLOCK_SCHEMA = (
    "part int, start long, doc_ids array<long>, n_tokens array<long>, block_tokens long, words binary, "
    "places array<long>, states binary, ids_crc32 long"
)


def document_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids and end token, in tasks that hold ascending ranges of doc_id.

    ``part`` numbers the ranges; ``start`` counts the tokens before the document in its range.
    Each task adds a last row of its own: only there, ``counts`` holds how often it has met each token.
    """
    definition = shared_file(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    names = ["part", "start", "doc_id", "ids", "counts"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        before, counts, part = 0, np.zeros(1, np.int64), None
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for a, b in text_groups(texts):
                ids = [own + end for own in encoder.encode(texts[a:b])]
                ends = before + np.cumsum([len(own) // 4 for own in ids])
                starts = np.concatenate([[before], ends[:-1]])
                before = int(ends[-1])
                n = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                n[: len(counts)] += counts
                counts, part = n, batch.column(0).slice(a, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(starts, pa.int64()), batch.column(1).slice(a, b - a),
                     pa.array(ids, pa.binary()), pa.nulls(b - a, pa.binary())], names)
        if part is not None:
            yield pa.RecordBatch.from_arrays([part, pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                              pa.array([counts.astype("<i8").tobytes()], pa.binary())], names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "part int, start long, doc_id long, ids binary, counts binary")


def count_tokens(ids: DataFrame) -> DataFrame:
    """How often each token occurs: token, n; added up from the counts of the tasks that encoded the documents."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for own in batch.column(0):
                n = np.frombuffer(own.as_py(), "<i8")
                total = np.pad(total, (0, max(len(n) - len(total), 0)))
                total[: len(n)] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    return ids.where("counts IS NOT NULL").select("counts").mapInArrow(add_up, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _table(spark: SparkSession, store: str) -> ans.FrequencyTable:
    """The store's coding table; as long as the vocabulary, whatever the corpus."""
    rows = spark.read.schema("token long, n long").parquet(f"{store}/frequencies").collect()
    counts = np.zeros(max((r.token for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.token] = r.n
    return ans.FrequencyTable.from_counts(counts)


def write_store(docs: DataFrame, tokenizer: str, end_id: int = 2, block_tokens: int = BLOCK_TOKENS) -> str:
    """Encode all documents into a new store under the shared folder; returns its path."""
    spark = docs.sparkSession
    store = new_location(spark, "token-store")
    # Written once: the frequencies of all tokens must be known before the first block is coded.
    raw = f"{store}/ids"
    ids = document_ids(docs, tokenizer, end_id)
    ids.write.option("compression", "zstd").parquet(raw)
    ids = spark.read.schema(ids.schema).parquet(raw)
    write_table(count_tokens(ids), f"{store}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark, store))

    def pack(part: int, start: int, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        joined = b"".join(own for _, own in held)
        coded = ans.encode(np.frombuffer(joined, "<u4"), table.value)
        values = [part, start, [d for d, _ in held], [len(own) // 4 for _, own in held], len(joined) // 4,
                  coded.words.astype("<u4").tobytes(), coded.places.tolist(), coded.states.astype("<u8").tobytes(),
                  zlib.crc32(joined)]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(),
                 pa.list_(pa.int64()), pa.binary(), pa.int64()]
        names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, at, first = [], 0, None, 0
        for batch in batches:
            for part, start, doc_id, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # A task may read several files, or a piece of one: a block never spans a gap.
                if held and (size >= block_tokens or (part, start) != (at, first + size)):
                    yield pack(at, first, held)
                    held, size = [], 0
                if not held:
                    at, first = part, start
                held.append((doc_id, own))
                size += len(own) // 4
        if held:
            yield pack(at, first, held)

    write_table(ids.where("counts IS NULL").drop("counts").mapInArrow(code, BLOCK_SCHEMA), f"{store}/blocks")
    return store


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every document's doc_id, start (tokens of all documents before it), n_tokens and ids."""
    table = spark.sparkContext.broadcast(_table(spark, store))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{store}/blocks")
    # One row per range of documents: as many as the writer's shuffle had partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("block_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    blocks = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = table.value.slots()
        for batch in batches:
            for row in batch.to_pylist():
                stream = ans.Stream(np.frombuffer(row["words"], "<u4"), np.array(row["places"], np.int64),
                                    np.frombuffer(row["states"], "<u8").reshape(-1, ans.LANES))
                ids = ans.decode(stream, row["block_tokens"], table.value, slots).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"the block starting with document {row['doc_ids'][0]} is damaged")
                n = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - n), pa.array(n),
                     pa.array([ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, store the ids, and read every document's ids back from the store."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    store = write_store(docs, tokenizer_path("byte_bpe_50k.json"))
    return read_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
