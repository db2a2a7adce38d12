"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint is the ``SIZE`` smallest distinct hashes of a text's five-word
shingles, in ascending order.  Fingerprints of parts merge into the exact
fingerprint of the whole, and two of them estimate resemblance, containment
and the number of distinct shingles.  Everything is a column expression or an
aggregation.

Null, empty and blank texts have an empty fingerprint; two empty ones have a
likeness of 1, an empty and a non-empty one of 0.  A text with fewer words than
a shingle has its whole word sequence as its one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5


def fingerprint(text: Column, size: int = SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as an ascending array of longs; a text is read once."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1)))
        hashes = F.transform(starts, lambda k: F.xxhash64(F.slice(w, k, F.lit(width))))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)

    # Binding the words to a lambda variable keeps them from being split anew in every place that names them.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.expr("array()").cast("array<long>"))
                                 .otherwise(of_words(w))))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_fingerprints(parts: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per group of parts.

    Repeated hashes go before the shuffle on the group, and of the rest each
    task sends on no more than ``size`` a group, however many parts it has.
    Groups whose parts are all empty are absent.
    """
    hashes = parts.select(*by, F.explode(column).alias("h")).distinct()
    place = Window.partitionBy(*by).orderBy("h")
    smallest = hashes.withColumn("place", F.row_number().over(place)).where(F.col("place") <= size)
    return smallest.groupBy(*by).agg(F.sort_array(F.collect_list("h")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union)).cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` is empty."""
    r = resemblance(a, b, size)
    both = r / (1 + r) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string: its hashes in 16 hexadecimal digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def range_of(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    all_bounds = F.lit(bounds)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(all_bounds, at + step - 1) <= value), at + step).otherwise(at))


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Every document with the ``columns`` of itself and, as next_..., of the next by doc_id.

    The first document follows the last.  Documents are dealt to ranges of
    doc_id, as many as the session has shuffle partitions.  Each range also
    gets a copy of the document that starts the next one, so a window within
    the range sees every neighbour.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(F.percentile_approx("doc_id", [k / n for k in range(n)], 100 * n).alias("starts"),
                        F.min("doc_id").alias("least")).first()
    # Each bound is the id of a document, the first of its range.
    starts = sorted({found.least, *(found.starts or [])} - {None})
    at = F.greatest(range_of(F.col("doc_id"), starts), F.lit(1))
    guest = F.when(F.get(F.lit(starts or [0]), at - 1) == F.col("doc_id"), F.when(at == 1, len(starts)).otherwise(at - 1))
    dealt = (docs.withColumn("range", F.explode(F.array_compact(F.array(F.struct(at.alias("at"), F.lit(False).alias("guest")),
                                                F.when(guest.isNotNull(), F.struct(guest.alias("at"), F.lit(True).alias("guest")))))))
             .select("*", "range.at", "range.guest").drop("range").repartition(n, "at").withColumns(columns))
    order = Window.partitionBy("at").orderBy("guest", "doc_id", "text")
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("NOT guest").drop("at", "guest")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with the likeness to the copy and to the next document.

    The edited copy of a document ends with the start of the next document in
    place of its own last quarter.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(docs, {"text": F.col("text"), "fingerprint": fingerprint(F.col("text"))})
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    both = both.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    both = both.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        distinct_shingles(F.col("fingerprint")).alias("distinct_shingles"))
