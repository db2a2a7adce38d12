"""Removal of lines that recur across documents, recognised by log templates.

Lines are parsed by a tree of fixed depth, as log messages are.  The first
level is the number of tokens, the next ``DEPTH`` levels are the leading
tokens; tokens with digits count as variable fields, unless they are most of
the line.  In a leaf, the remaining tokens are cut into ``FIELDS`` fields, and a
line takes part in one template without a variable field and one for each field
that may vary.  Two lines share a template if they differ in one field at most.
Every level is a hash of the line itself, so templates are counted by plain
aggregation and no task ever holds the lines of a leaf.

A template that occurs in ``LEAST_DOCUMENTS`` documents recurs.  Its lines stay
in the document with the smallest id and are dropped from all others, whatever
their share of the text.  Only where a single other document has nearly the same
lines (``COPY_SHARE``), the document is a copy as a whole rather than one with
boilerplate in it; it keeps what that document keeps, for near-duplicate removal
to judge.

Lines of fewer than ``LEAST_TOKENS`` tokens never form templates.  Null texts
stay null.  Rows with equal document ids count each as a document and lose the
same lines.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.llm.id_filter import id_filter, split_by_filter
from rehablens.llm.workers import forget
from rehablens.storage import materialize

DEPTH = 2
FIELDS = 4
LEAST_TOKENS = 4
LEAST_DOCUMENTS = 3
#: As for near-duplicates: what two documents have in common, of all that either has.
COPY_SHARE = 0.8
#: Stands for a token with digits, and for a field that may vary.
VARIABLE = "<*>"

_DIGITS = frozenset("0123456789")


def template_keys(line: str) -> tuple[int, list[int]]:
    """The line's number of tokens and the 64-bit keys of its templates, the one without a variable field first."""
    tokens = line.split()
    n = len(tokens)
    if n < LEAST_TOKENS:
        return n, []
    if not _DIGITS.isdisjoint(line):
        masked = [t if _DIGITS.isdisjoint(t) else VARIABLE for t in tokens]
        if 2 * masked.count(VARIABLE) <= n:  # else it is data rather than a message about data
            tokens = masked
    branch = f"{n}\n" + "\n".join(tokens[:DEPTH]) + "\n"
    rest = tokens[DEPTH:]
    cuts = [len(rest) * k // FIELDS for k in range(FIELDS + 1)]
    fields = [" ".join(rest[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = [xxhash.xxh64_intdigest(branch + "\n".join(fields))]
    if len(rest) >= FIELDS:  # else one field would be most of what tells the line apart
        for k in range(FIELDS):
            keys.append(xxhash.xxh64_intdigest(f"{branch}{k}\n" + "\n".join([*fields[:k], VARIABLE, *fields[k + 1 :]])))
    return n, keys


LINES = "array<struct<line: int, n_tokens: long, keys: array<long>>>"


def parse_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and the document's lines that can recur, with their places from 0 and template keys."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            place, tokens, keys, line_ends, doc_ends, total = [], [], [], [0], [0], []
            for text in batch.column(1).to_pylist():
                parsed = [template_keys(line) for line in (text or "").split("\n")]
                total.append(sum(n for n, _ in parsed))
                for at, (n, own) in enumerate(parsed):
                    if own:
                        place.append(at)
                        tokens.append(n)
                        keys += own
                        line_ends.append(len(keys))
                doc_ends.append(len(place))
            key_lists = pa.ListArray.from_arrays(pa.array(line_ends, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64)))
            lines = pa.StructArray.from_arrays(
                [pa.array(place, pa.int32()), pa.array(tokens, pa.int64()), key_lists], ["line", "n_tokens", "keys"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.ListArray.from_arrays(pa.array(doc_ends, pa.int32()), lines)],
                ["doc_id", "n_tokens", "lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(parse, f"doc_id {kind}, n_tokens long, lines {LINES}")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the places of the lines to drop from it; documents that keep all lines are absent."""
    spark = docs.sparkSession
    parsed = materialize(spark, parse_lines(docs), "lines")
    # A template counts once per document: repeats within a document are no repeats across documents.
    once = parsed.select("doc_id", F.explode(F.array_distinct(F.flatten("lines.keys"))).alias("key"))
    templates = once.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    templates = materialize(spark, templates.where(F.col("n") >= LEAST_DOCUMENTS).select("key", "first"), "line-templates")
    lines = parsed.select("doc_id", F.col("n_tokens").alias("all"), F.explode("lines").alias("l"))
    keyed = lines.select("doc_id", "all", "l.line", "l.n_tokens", F.explode("l.keys").alias("key"))
    # Like the list of lines, the templates grow with the corpus and are never broadcast.
    repeated = keyed.join(templates.hint("merge"), "key").where("doc_id > first").groupBy("doc_id", "all", "line", "n_tokens").agg(F.min("first").alias("first"))
    repeated = materialize(spark, repeated, "repeated-lines")
    recurring = repeated.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("all").alias("all"))
    # Only documents that consist of recurring lines can be copies; each is compared with the one that has most of them first.
    likely = recurring.where(F.col("n") >= COPY_SHARE * F.col("all")).select("doc_id", "all")
    source = repeated.groupBy("doc_id", "first").agg(F.sum("n_tokens").alias("n")).groupBy("doc_id").agg(F.max_by("first", "n").alias("source"))
    sizes = parsed.groupBy(F.col("doc_id").alias("source")).agg(F.max("n_tokens").alias("all_source"))
    pairs = materialize(spark, likely.join(source, "doc_id").join(sizes, "source"), "likely-copies")
    held = keyed.select(F.col("doc_id").alias("source"), "key").join(pairs.select("source").distinct(), "source", "left_semi").distinct()
    common = keyed.drop("all").join(pairs, "doc_id").join(held, ["source", "key"], "left_semi").select(
        "doc_id", "source", "all", "all_source", "line", "n_tokens").distinct()
    copies = common.groupBy("doc_id", "source", "all", "all_source").agg(F.sum("n_tokens").alias("n")).where(
        F.col("n") >= COPY_SHARE * (F.col("all") + F.col("all_source") - F.col("n")))
    # A copy keeps the lines that its source keeps, so the two stay alike.
    kept = copies.select("doc_id", F.col("source").alias("first"))
    return repeated.join(kept, ["doc_id", "first"], "left_anti").groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines, and n_dropped, the number of lines each has lost.

    Only texts that lose lines are shuffled to meet their list.
    """
    dropped = materialize(docs.sparkSession, recurring_lines(docs), "recurring-lines")
    docs = docs.drop("n_dropped")
    losing, whole = split_by_filter(docs, id_filter(dropped))
    # The list grows with the corpus, so it is never broadcast.
    dropped = dropped.select(F.col("doc_id").alias("_of"), F.col("lines").alias("_lines")).hint("merge")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_lines", k)), "\n")
    losing = losing.join(dropped, F.col("doc_id") == F.col("_of"), "left").withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept),
        "n_dropped": F.coalesce(F.size("_lines"), F.lit(0)).cast("long")}).drop("_of", "_lines")
    return losing.unionByName(whole.withColumn("n_dropped", F.lit(0).cast("long")))


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_recurring_lines(docs)
