"""A filter of fixed size that names documents to tasks, so that only their texts are shuffled or read closely."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter: 16 MB, whatever the number of documents.
FILTER_BITS = 1 << 27


def filter_bit() -> Column:
    """The bit that stands for a row's doc_id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def id_filter(wanted: DataFrame) -> Broadcast:
    """The bits of all ``wanted`` ids.  A filter that fills up only lets more documents pass."""
    words = wanted.select(filter_bit().alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    found = words.toArrow()  # at most FILTER_BITS / 64 rows
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return wanted.sparkSession.sparkContext.broadcast(bits)


def passes(passing: Broadcast, bit: pa.Array) -> pa.Array:
    """Whether the rows with these bits may be among the wanted ones."""
    bit = bit.to_numpy()
    return pa.array(passing.value[bit // 64] >> (bit % 64) & 1 == 1)


def split_by_filter(docs: DataFrame, passing: Broadcast) -> tuple[DataFrame, DataFrame]:
    """The documents that may be wanted, and those that surely are not."""
    columns = docs.columns

    def part(wanted: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = passes(passing, batch.column(len(columns)))
                kept = batch.filter(own if wanted else pc.invert(own))
                yield pa.RecordBatch.from_arrays(kept.columns[: len(columns)], columns)

        return docs.select(*[docs[c] for c in columns], filter_bit()).mapInArrow(choose, docs.schema)

    return part(True), part(False)
