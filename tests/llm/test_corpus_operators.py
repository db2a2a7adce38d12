"""Corpus operators against brute force, exact round trips and held-out accuracy.

The texts are made up for the tests: null, empty, blank and long ones, repeats,
near copies, and personal data that belongs to nobody.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rehablens.llm import (
    ans,
    bpe_automaton,
    fingerprints,
    line_templates,
    near_duplicates,
    packing,
    privacy,
    quality,
    sharding,
    token_store,
    vector_search,
)
from rehablens.llm.components import connected_components
from rehablens.llm.tokens import PieceEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, shingles string, score string, keys int"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    out: list[str | None] = [None, "", "  \n ", "one", "one", "One two", "x" * 50_000, "é ß 9 <|endoftext|> it's  two\n\nlines"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 120))
        for edits in (0, 0, 1, 3, 8):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operators use themselves.
    return spark.createDataFrame([(k, t, "own", "own", 1) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, width):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    component = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width).collect()}
    assert {k: r.component_id for k, r in got.items()} == component
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (k == component[k]) for k, r in got.items())


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(90, 80), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(61), 0) | {80: 80, 90: 80}


def test_fingerprints_estimate_and_merge(spark):
    a, b = ([f"t{k}" for k in range(s, s + 2000)] for s in (0, 500))
    row = spark.createDataFrame([(" ".join(a), " ".join(b))], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    r = row.select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                   fingerprints.distinct_shingles(F.col("a"))).first()
    assert abs(r[0] - 0.6) < 0.15 and abs(r[1] - 0.75) < 0.15 and abs(r[2] / 1996 - 1) < 0.3
    parts = row.select(F.lit(1).alias("g"), F.explode(F.array("a", "b")).alias("fingerprint"))
    merged = fingerprints.merge_fingerprints(parts, ["g"]).first()["fingerprint"]
    assert merged == row.select(fingerprints.merged(F.col("a"), F.col("b"))).first()[0]


def test_next_document_wraps_around(docs, texts):
    got = {r.doc_id: r.next_t for r in fingerprints.with_next(docs, {"t": F.coalesce("text", F.lit(""))}).collect()}
    assert got == {k: texts[(k + 1) % len(texts)] or "" for k in texts}


def test_smallest_capacity_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        sizes, shards = [rng.choice([0, 1, 5, 40]) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True))
                   for c in combinations(sorted([*range(len(sizes) + 1)] * 3), shards - 1))
        cuts = [0, *sharding.contiguous_cuts(sizes, shards), len(sizes)]
        assert sharding.smallest_capacity(sizes, shards) == best
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) <= best


def test_shards_hold_copies_together_and_slots_are_gapless(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_packing_cuts_only_long_documents_and_fills_sequences(docs, texts):
    encoder = PieceEncoder(open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8").read())
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=512).collect()
    for k, t in texts.items():
        ids = encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k)
        assert own == [(p, s, len(ids[s : s + 512]), zlib.crc32(np.array(ids[s : s + 512], "<u4").tobytes()))
                       for p, s in enumerate(range(0, len(ids), 512))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 512
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 512 * 1.1) + 1


def test_the_fullest_sequence_closes_first():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (9, 5, 7)] == [(0, 0), (1, 0), (2, 0)]  # opening the third closes the first
    assert bins.place(1) == (2, 7) and bins.place(5) == (1, 5)


def test_token_store_round_trip_and_damage(spark, docs, texts, definition, tmp_path):
    store = token_store.write_store(docs, tokenizer_path("byte_bpe_50k.json"), block_tokens=300)
    encoder, start = PieceEncoder(definition), 0
    got = {r.doc_id: r for r in token_store.read_store(spark, store).collect()}
    for k, t in texts.items():
        ids = np.array([*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (got[k].start, got[k].n_tokens, bytes(got[k].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4

    # A copy whose coder states are changed on purpose: the second byte of each 64-bit one.
    damage = F.udf(lambda states: bytes(b ^ 0x55 if k % 8 == 1 else b for k, b in enumerate(states)), "binary")
    spark.read.parquet(f"{store}/blocks").withColumn("states", damage("states")).write.parquet(f"{tmp_path}/blocks")
    spark.read.parquet(f"{store}/frequencies").write.parquet(f"{tmp_path}/frequencies")
    with pytest.raises(PythonException):
        token_store.read_store(spark, str(tmp_path)).collect()


def test_ans_decodes_from_every_checkpoint():
    symbols = np.random.default_rng(1).zipf(1.5, 1_200_000).clip(0, 5000).astype(np.uint32)
    table = ans.FrequencyTable.from_counts(np.bincount(symbols))
    coded = ans.encode(symbols, table)
    assert len(coded.places) == 3 and coded.words.nbytes < symbols.nbytes / 3
    for c in range(3):
        rest = ans.decode(coded, len(symbols), table, table.slots(), c)
        assert (rest == symbols[c * ans.CHECKPOINT_STEPS * ans.LANES :]).all()


def test_automaton_equals_the_library(definition, texts):
    machine, library = bpe_automaton.Automaton(definition), PieceEncoder(definition).tokenizer
    rng = random.Random(5)
    odd = ["".join(rng.choices(["a", "aa", "the", " ", "\n", "'ll", "é", "　", "9", "--", "<|endoftext|>", "\x85"], k=12)) for _ in range(3000)]
    for t in [*odd, *(t or "" for t in texts.values() if len(t or "") < 9999)]:
        ids = machine.encode(t)
        assert ids == library.encode(t, add_special_tokens=False).ids
        assert machine.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_personal_data_equals_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(2)
    for _ in range(20_000):
        t = "".join(rng.choices(rng.choice(["ab@.- é", "0123456789 -", "12.0 +()-", "a1@.+-2 ", "0.255.1"]), k=30))
        want = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, t):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and privacy.passes_luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert privacy.find_spans(t) == sorted(want)


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers; several of one kind, and kinds in another order than they are listed in.
    rows = [(1, "+1 (555) 010-0199 then a@mail.example.com, b@mail.example.com and 10.0.0.1"), (2, "4111 1111 1111 1111"), (3, None),
            (4, "0" * 5000 + "10.0.0.1")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in privacy.personal_data(spark, str(tmp_path)).collect()}
    assert {k: (r.n_email, r.n_ip, r.n_card, r.n_phone) for k, r in got.items()} == {
        1: (2, 1, 0, 1), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0), 4: (0, 1, 0, 0)}
    assert got[1].base_sha256 == hashlib.sha256(b"phone:0:17,email:23:41,email:43:61,ip:66:74").hexdigest()


def test_terms_that_disclose_a_value_are_masked(spark):
    rows = [(k, f"n{k} m{k} Zorblax o{k} q.z@mail.example.com p{k}") for k in range(5)] + [(k, f"some words {k}") for k in range(10, 300)]
    rows += [(400, "copy of one passage r@mail.example.com"), (401, "copy of one passage r@mail.example.com"), (402, None)]
    got = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == "n1 m1  o1 [EMAIL] p1" and got[10] == "some words 10"
    assert got[400] == got[401] == "copy of one passage [EMAIL]" and got[402] is None


def test_rare_values_are_judged_by_their_domain(spark):
    # Made-up addresses, each in one document only, of a company named near all of them.
    rows = [(k, f"n{k} m{k} Zorblax o{k} user{k}@zb.example.com p{k}") for k in range(5)] + [(k, f"some words {k}") for k in range(10, 300)]
    copied = " ".join(f"c{k}" for k in range(60))
    rows += [(400 + k, f"{copied} e{k} r@copy.example.com f{k} {copied}") for k in range(5)]
    got = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == "n1 m1  o1 [EMAIL] p1" and got[10] == "some words 10"
    assert got[401] == f"{copied} e1 [EMAIL] f1 {copied}"


def test_disclosing_terms_are_masked_wherever_they_stand(spark):
    # Made-up texts: the name is repeated far from the address, and in a document without it.
    far = " ".join(["plain"] * 40)
    rows = [(k, f"n{k} m{k} Zorblax o{k} q.z@mail.example.com p{k} {far} zorblax r{k}") for k in range(40)]
    rows += [(k, f"some plain words {k}") for k in range(50, 900)] + [(900, "Zorblax called again")]
    got = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"n1 m1  o1 [EMAIL] p1 {far}  r1" and got[900] == " called again"


def test_rows_without_an_id_are_masked(spark):
    # Made-up addresses; two rows share an id but not their text.
    rows = [(None, "write to a@mail.example.com"), (None, "or b.c@mail.example.com"), (1, "x y@mail.example.com"), (1, "y@mail.example.com and more")]
    got = sorted(r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == ["[EMAIL] and more", "or [EMAIL]", "write to [EMAIL]", "x [EMAIL]"]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 30, (400, 16))).astype(int)
    vectors[100:220] = vectors[0]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (950, [1, None])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        assert got.pop(q) == [(k, scores[k]) for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
    assert not got


def test_quality_learns_from_labels_and_holds_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_recurring_lines_go_but_copies_and_first_lines_stay(spark):
    line = "Copyright {} by the authors of this site all rights reserved"
    own = [" ".join(f"{c}{k}x{i}" for i in range(20)) for k, c in enumerate("abcdef")]
    rows = [(k, f"{own[k]}\n{line.format(2000 + k)}") for k in range(4)] + [(k, "the same line in every copy of a text") for k in range(10, 14)]
    rows += [(20, None), (21, ""), (22, "short line\nshort line")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.without_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == (rows[0][1], 0) and all(got[k] == (own[k], 1) for k in range(1, 4))
    assert all(got[k] == (t, 0) for k, t in rows[4:])


def test_pages_of_mostly_boilerplate_lose_it(spark):
    # Made-up pages: two blocks of common lines around a few words of their own, and whole copies of another page.
    common = ["\n".join(f"{c}{k} is a line that all pages of site {c} have" for k in "pqrstu") for c in "ab"]
    own = [" ".join(f"{c}{i}" for i in range(30)) for c in "uvwxyz"]
    copied = "\n".join(" ".join(f"{c}{i}" for i in range(50)) for c in "klmno")
    rows = [(k, f"{common[0]}\n{own[k]}\n{common[1]}") for k in range(6)] + [(k, f"{copied}\n{common[0]}\nz{k}") for k in range(10, 14)]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and all(got[k] == own[k] for k in range(1, 6))
    assert all(got[k] == f"{copied}\nz{k}" for k in range(10, 14))


def test_empty_tables(spark, nothing):
    path = tokenizer_path("byte_bpe_50k.json")
    store = token_store.write_store(nothing, path)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates.near_duplicates(nothing), sharding.shard_documents(nothing), packing.pack_documents(nothing, path),
                   token_store.read_store(spark, store), bpe_automaton.encode_texts(nothing, path), privacy.sanitise(nothing),
                   fingerprints.with_next(nothing, {"t": F.col("text")}), line_templates.without_recurring_lines(nothing),
                   quality.with_score(nothing, quality.fit_quality(nothing, labels))):
        assert result.collect() == []
