"""Packing of documents into training sequences by bounded-space online best-fit.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut.  Pieces arrive in an order that a hash of their identity decides and
go one by one into the open sequence they fill best.  A task keeps a fixed
number of sequences open, indexed by free space in a bitset, so a placement is
a few integer operations and memory stays the same at every corpus size.  When
a further sequence must be opened, the fullest closes.

Rows with equal identity are placed each on their own.  Null texts count as
empty: such a document is one piece holding only its end token.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.llm.tokens import piece_encoder, shared_file, text_groups, tokenizer_path
from rehablens.llm.workers import forget
from rehablens.storage import materialize

#: Pieces that one packing task places.  Every task ends with a few unfilled
#: sequences, so tasks are as many as the pieces need, not as many as there are cores.
PIECES_PER_TASK = 200_000
#: Sequences a task keeps open.
OPEN_SEQUENCES = 1024


class BestFit:
    """Open sequences keyed by free space: bit ``f`` is set if one with ``f`` free tokens is open."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0
        self.by_free: dict[int, list[int]] = {}
        self.n_open = self.n_sequences = 0

    def _take(self, free: int) -> int:
        """Remove one open sequence with exactly ``free`` free tokens."""
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            del self.by_free[free]
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the open sequence with the least sufficient space; its sequence and offset."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        rest = free - length
        if rest:
            if self.n_open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.by_free.setdefault(rest, []).append(sequence)
            self.free |= 1 << rest
            self.n_open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a ``tokenizers`` definition.  Returns doc_id,
    piece (from 0), start, length and ids (little-endian unsigned 32-bit integers).
    """
    definition = shared_file(docs.sparkSession, tokenizer)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in text_groups(texts):
                row, piece, ids = [], [], []
                for k, own in enumerate(encoder.encode(texts[a:b]), a):
                    own += end
                    for p, at in enumerate(range(0, len(own), 4 * capacity)):
                        row.append(k)
                        piece.append(p)
                        ids.append(own[at : at + 4 * capacity])
                n = np.array(piece, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(n * capacity),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, identity: list[str], capacity: int = 4096,
                most_open: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``capacity``.

    ``identity`` names the columns that tell pieces apart; their hash deals the
    pieces to tasks and orders them there, so a task that runs again packs alike.
    ``pieces`` is read twice: pass a written table.
    """
    tasks = pieces.count() // pieces_per_task + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget()
        bins = BestFit(capacity, most_open)
        first = TaskContext.get().partitionId() << 40
        for lengths in batches:
            placed = np.array([bins.place(n) for n in lengths.tolist()], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"sequence_id": placed[:, 0] + first, "offset": placed[:, 1]})

    # Workers get the lengths alone, in the rows' order; all other columns, such as token ids, stay where they are.
    # Where a piece goes depends on those before it, so the rows must be sorted and every piece placed once.
    ordered = pieces.repartition(tasks, *identity).sortWithinPartitions(F.xxhash64(*identity), *identity)
    placed = ordered.withColumn("_placed", place.asNondeterministic()("length"))
    return placed.select(*pieces.columns, "_placed.sequence_id", "_placed.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Place every document's pieces: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With ``with_ids``, every row also carries its ``ids``.  Without, they stay out of
    the shuffle, and their checksum tells a reader who encodes again that they are the same.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return pack_pieces(materialize(docs.sparkSession, pieces.select(*columns), "token-pieces"), ["doc_id", "piece"], capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 word-piece tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
