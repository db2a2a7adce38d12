"""Personal data in texts, and the terms around it that give it away.

Patterns find e-mail addresses, IP addresses, payment card numbers and phone
numbers.  Masking them is not enough where other words in the texts point to the
same person, so the corpus is asked how much a term discloses.  For a term and
a protected entity, pointwise mutual information over whole documents says how
much seeing the term tells about the entity; divided by the information content
of the entity it becomes a share between 0 (nothing) and 1 (everything).  Terms
from ``GENERALISE_FROM`` on are replaced by a general word, those from
``REMOVE_FROM`` on are removed, wherever they stand in any text.

An entity is one address or number, or a broader one that it belongs to, such
as an e-mail domain or a network.  Most values are too rare to be judged alone,
but share a broader entity with others.

Only terms seen with an entity in at least ``LEAST_SOURCES`` sources count, and
more often than chance explains, given how many pairs are judged.
Documents that repeat each other's text are one source, so copies do not make
their words look like secrets.  Null texts count as empty and have no spans.
Rows with equal document ids, null included, are searched for the same terms.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.llm.components import connected_components
from rehablens.llm.texts import mix, shingle_sets, utf8_slices, word_hashes
from rehablens.llm.workers import forget
from rehablens.storage import materialize

#: Kinds of spans: what the patterns find, then what the co-occurrences add.
KINDS = ("email", "ip", "card", "phone", "related", "revealing")
#: What takes the place of a span.
REPLACEMENTS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", "")
GENERALISE_FROM = 0.7
REMOVE_FROM = 0.95
LEAST_SOURCES = 3
#: So many of all judged pairs may be expected to pass by chance.
CHANCE_PAIRS = 0.05
#: Characters on either side of a value that make up its context.
CONTEXT_CHARACTERS = 80
#: Documents are copies if they share the context of a value or one of so many pairs of min-hashes, which
#: most do that have a third of their shingles in common, and few that have a tenth.
SKETCH_PAIRS = 16
SHINGLE_WORDS = 5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
#: Terms are runs of letters and digits; bytes of non-ASCII characters count as letters.
_TERM = re.compile("[A-Za-z0-9\u0080-\U0010ffff]+")
_TERM_BREAKS = ~np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield start, free
        at = text.find("@", free)


def find_spans(text: str) -> list[Span]:
    """Personal data by pattern, ordered by start and kind; each kind leftmost first, without overlaps."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(n) <= 3 and int(n or 0) <= 255 for n in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def entities(kind: int, found: str) -> list[str]:
    """What a value names, from the value itself to the broadest entity it belongs to."""
    if kind == 0:
        levels = [found.lower(), found[found.index("@") :].lower()]
    elif kind == 1:
        parts = [p.lstrip("0") or "0" for p in found.split(".")]
        levels = [".".join(parts[:k]) for k in (4, 3, 2, 1)]
    else:
        digits = _NOT_DIGIT.sub("", found)
        levels = [digits, digits[:6], digits[:4]] if kind == 2 else [digits, digits[:-4], digits[:-7]]
    return [f"{KINDS[kind]}:{level}:{value}" for level, value in enumerate(levels)]


def _document_terms(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's distinct terms."""
    out = []
    for part in utf8_slices(texts):
        words, first = word_hashes(part, _TERM_BREAKS)
        out += [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def _sketches(texts: pa.Array) -> list[np.ndarray]:
    """Pairs of min-hashes of each text's shingles, every pair as one number; none for a text without words."""
    out, salts = [], mix(np.arange(1, 2 * SKETCH_PAIRS + 1, dtype=np.uint64))
    for part in utf8_slices(texts):
        shingles, first = shingle_sets(part, SHINGLE_WORDS)
        for a, b in zip(first[:-1], first[1:], strict=True):
            least = np.array([mix(shingles[a:b] ^ salt).min() for salt in salts] if a < b else [], np.uint64)
            out.append(mix(least[::2] + mix(least[1::2])).view(np.int64))
    return out


def _signed(data: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(data)).view(np.int64))


SPANS = "array<struct<start: int, kind: int, end: int>>"
TERMS = "array<struct<term: long, kind: int>>"


def find_mentions(docs: DataFrame) -> DataFrame:
    """One row per text with personal data: its entities, the other terms in it, and hashes that its copies share."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            named, rests, contexts = [], [], []
            for text in batch.column(0).to_pylist():
                spans = find_spans(text or "")
                if not spans:
                    continue
                pieces, at = [], 0
                for a, _, b in spans:
                    pieces += [text[at:a], " " * (b - max(a, at))]
                    at = max(at, b)
                rest = "".join([*pieces, text[at:]])
                near = {" ".join(_TERM.findall(rest[max(a - CONTEXT_CHARACTERS, 0) : b + CONTEXT_CHARACTERS])) for a, _, b in spans}
                named.append(sorted({_signed(e) for a, kind, b in spans for e in entities(kind, text[a:b])}))
                rests.append(rest)
                contexts.append([_signed(c) for c in near if c])
            rest = pa.array(rests, pa.large_string())
            marks = [[*s.tolist(), *c] for s, c in zip(_sketches(rest), contexts, strict=True)]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(named, longs), pa.array(_document_terms(rest), longs), pa.array(marks, longs)], ["entities", "terms", "marks"])

    found = docs.select("text").mapInArrow(find, "entities array<long>, terms array<long>, marks array<long>")
    # A text of nothing but values has no marks; all such texts are one source.
    return found.withColumn("source", F.coalesce(F.get("marks", F.lit(0)), F.lit(0)))


def with_sources(spark: SparkSession, found: DataFrame) -> DataFrame:
    """The mentions with one ``source`` for all documents that repeat each other's text."""
    marks = found.select("source", F.explode("marks").alias("mark"))
    first = marks.groupBy("mark").agg(F.min("source").alias("a"), F.max("source").alias("z")).where("a < z")
    edges = marks.join(first, "mark").where("source > a").select("a", F.col("source").alias("b")).distinct()
    same = connected_components(materialize(spark, edges, "copies")).withColumnRenamed("id", "source")
    return found.join(same, "source", "left").select("entities", "terms", F.coalesce("component", "source").alias("source"))


def term_documents(docs: DataFrame) -> DataFrame:
    """In how many documents each term occurs, as partial counts: term, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n = np.unique(np.concatenate([np.empty(0, np.int64), *_document_terms(batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64))], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long")


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that disclose a protected entity: term, kind."""
    spark = docs.sparkSession
    found = with_sources(spark, materialize(spark, find_mentions(docs), "mentions"))
    found = materialize(spark, found, "sources")
    named = found.select("source", F.explode("entities").alias("entity")).groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.count_distinct("source").alias("sources"))
    named = materialize(spark, named.where(F.col("sources") >= LEAST_SOURCES).drop("sources"), "entities")
    terms = found.select("source", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("sources"))
    terms = materialize(spark, terms.where(F.col("sources") >= LEAST_SOURCES).select("term"), "terms")
    # Counted over all documents; joined before the sum, so that only terms in question are shuffled.
    everywhere = term_documents(docs).join(terms, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))
    everywhere = materialize(spark, everywhere, "term-documents")
    n = F.lit(float(docs.count()))

    def share(n_both):
        # Null for an entity in every document, about which nothing is left to disclose.
        return F.try_divide(F.log2(n_both * n / (F.col("n_term") * F.col("n_entity"))), F.log2(n / F.col("n_entity")))

    pairs = (found.select("source", "terms", F.explode("entities").alias("entity")).join(named, "entity")
             .select("source", "entity", "n_entity", F.explode("terms").alias("term")).join(everywhere, "term")
             # Terms too common to reach the share even if every document with the entity had them.
             .where(share(F.least("n_entity", "n_term")) >= GENERALISE_FROM))
    together = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(
        F.count("*").alias("n_both"), F.count_distinct("source").alias("sources")).where(F.col("sources") >= LEAST_SOURCES)
    # Chernoff's bound on meeting so often by chance, in bits.
    n_both, by_chance = F.least("n_both", "n_term"), F.col("n_term") * F.col("n_entity") / n
    surprise = n_both * F.log2(n_both / by_chance) - (n_both - by_chance) * math.log2(math.e)
    together = together.where(surprise >= math.log2(max(named.count() * everywhere.count(), 1) / CHANCE_PAIRS))
    disclosed = together.select("term", share(n_both).alias("share")).groupBy("term").agg(F.max("share").alias("share"))
    kind = F.when(F.col("share") >= REMOVE_FROM, KINDS.index("revealing")).otherwise(KINDS.index("related"))
    # Written, so that the next join knows its size.
    return materialize(spark, disclosed.where(F.col("share") >= GENERALISE_FROM).select("term", kind.alias("kind")), "disclosing-terms")


def documents_with_terms(docs: DataFrame, disclosed: DataFrame) -> DataFrame:
    """The disclosing terms that occur in each document: of (its id), terms."""

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_document_terms(batch.column(1)), pa.list_(pa.int64()))], ["of", "terms"])

    own = docs.select("doc_id", "text").mapInArrow(list_terms, f"of {docs.schema['doc_id'].dataType.simpleString()}, terms array<long>")
    own = own.select("of", F.explode("terms").alias("term")).join(disclosed, "term")
    return own.groupBy("of").agg(F.collect_set(F.struct("term", "kind")).cast(TERMS).alias("terms"))


def term_spans(text: str, spans: list[Span], kinds: dict[int, int]) -> list[Span]:
    """Every place outside ``spans`` where one of the terms stands; ``kinds`` has their hashes."""
    places = list(_TERM.finditer(text))
    hashes = [h for part in utf8_slices(pa.array([m[0] for m in places], pa.string()))
              for h in word_hashes(part, _TERM_BREAKS)[0].view(np.int64).tolist()]
    return [(m.start(), kinds[h], m.end()) for m, h in zip(places, hashes, strict=True)
            if h in kinds and not any(a < m.end() and m.start() < b for a, _, b in spans)]


def _with_terms(docs: DataFrame) -> DataFrame:
    """The documents with the disclosing terms to look for in each, as the last column."""
    own = materialize(docs.sparkSession, documents_with_terms(docs, disclosing_terms(docs)), "document-terms")
    return docs.join(own, docs["doc_id"].eqNullSafe(own["of"]), "left").select(*[docs[c] for c in docs.columns], own["terms"].alias("_terms"))


def _all_spans(text: str | None, terms: list[dict] | None) -> tuple[list[Span], list[Span]]:
    """Personal data by pattern, and the disclosing terms."""
    spans = find_spans(text or "")
    return spans, term_spans(text, spans, {t["term"]: t["kind"] for t in terms}) if text and terms else []


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced; overlapping spans are replaced together, by the first one's word."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], REPLACEMENTS[kind]]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms masked in ``text``; other columns as they are."""
    names = docs.columns
    at = names.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, terms in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                spans, added = _all_spans(text, terms)
                texts.append(masked(text, spans + added) if spans or added else text)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return _with_terms(docs).mapInArrow(mask, docs.schema)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and disclosing terms of all documents: counts by kind and the spans."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()}))
        for batch in batches:
            both = [[[dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans] for spans in _all_spans(text, terms)]
                    for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b[0] for b in both], span), pa.array([b[1] for b in both], span)], ["doc_id", "spans", "added"])

    both = _with_terms(docs).mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}, added {SPANS}")
    names = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.concat("spans", "added"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def of_kind(k):
        # A second parameter would be given the span's place in the list.
        return F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k]}")

    counts = [of_kind(k) for k in range(4)]
    return both.select("doc_id", *counts, F.sha2(written(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                       written(every).alias("spans"))
