"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton has a state for every token and accepts exactly the token
sequences that byte-pair encoding produces.  It is built from the merge rules
one after another.  At first there are only the 256 byte tokens, and any may
follow any.  The rule that merges ``a b`` into ``c`` adds one gadget: a state
``c`` that is entered from wherever ``a`` was entered and left to wherever
``b`` was left to, and from then on no arc leads from ``a`` to ``b``.

A gadget is stored as the pair it copies and its rule number, so the compiled
automaton is as large as the merge list.  An arc is looked up by following the
gadgets back to the two tokens it was copied from, and then kept in a table.

A word has exactly one accepted path whose arc labels spell it.  The encoder
takes the longest label at each place that the current state has an arc for
and steps back where a path ends.  Decoding emits the labels of the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rehablens.llm.tokens import CACHE_PIECES, PIECES, shared_file, text_groups, tokenizer_path

#: How the byte-level vocabulary splits text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Arcs kept in the table before it starts anew.
KNOWN_ARCS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary file writes for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Automaton:
    """The token automaton of a byte-level ``tokenizers`` definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        vocabulary: dict[str, int] = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        #: What each id's arc emits.
        self.labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, k in vocabulary.items():
            self.labels[k] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, k in special.items():
            self.labels[k] = token.encode()
        self.ids = {self.labels[k]: k for t, k in vocabulary.items() if t not in special}
        self.longest = max(map(len, self.ids))
        #: The gadget of each merged token: its rule number and the tokens whose arcs it copies.
        self.rule = [-1] * len(self.labels)
        self.enter = [-1] * len(self.labels)
        self.leave = [-1] * len(self.labels)
        #: The rule from which on no arc leads from one token to another.
        self.cut: dict[tuple[int, int], int] = {}
        for n, merge in enumerate(model["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(n, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def _add_gadget(self, n: int, a: int, b: int, c: int) -> None:
        self.rule[c], self.enter[c], self.leave[c] = n, a, b
        self.cut.setdefault((a, b), n)

    def has_arc(self, a: int, b: int) -> bool:
        """Whether ``b`` may follow ``a`` once all rules are in."""
        known = self.arcs.get((a, b))
        if known is None:
            if len(self.arcs) > KNOWN_ARCS:
                self.arcs.clear()
            known = self.arcs[a, b] = self._trace(a, b)
        return known

    def _trace(self, a: int, b: int) -> bool:
        now = len(self.labels)  # later than every rule
        while True:
            if self.cut.get((a, b), now) < now:
                return False
            made_a, made_b = self.rule[a], self.rule[b]
            if made_a < 0 and made_b < 0:
                return True  # two bytes, from the start
            if made_a > made_b:
                # The arc was copied from one that left the second half of a.
                a, now = self.leave[a], made_a
            elif made_b > made_a:
                # Of three equal tokens the first two merge, so none may stand before the merged pair.
                if a == self.enter[b] == self.leave[b]:
                    return False
                b, now = self.enter[b], made_b
            else:
                # A token after itself: the second half before the first, when the rule came in.
                a, b, now = self.leave[a], self.enter[b], made_a

    def encode_word(self, word: bytes) -> list[int]:
        """The one accepted path that spells ``word``."""
        ids, has_arc, longest = self.ids, self.has_arc, self.longest
        whole = ids.get(word)
        if whole is not None:
            return [whole]
        end = len(word)
        path: list[int] = []
        at, size = 0, min(longest, end)
        dead = set()  # places from which no path leads on, whatever came before
        while at < end:
            while size:
                k = ids.get(word[at : at + size])
                if k is not None and at + size not in dead and (not path or has_arc(path[-1], k)):
                    break
                size -= 1
            if size:
                path.append(k)
                at += size
                size = min(longest, end - at)
            else:
                # The prefix up to here has one correct last token; having failed with it, the place is dead.
                dead.add(at)
                size = len(self.labels[path.pop()])
                at -= size
                size -= 1
        return path

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; special tokens' strings become their ids."""
        out: list[int] = []
        known = self.words
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in PIECES.findall(part):
                ids = known.get(piece)
                if ids is None:
                    if len(known) > CACHE_PIECES:
                        known.clear()
                    ids = known[piece] = [k for w in WORDS.findall(piece) for k in self.encode_word(w.encode())]
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids, read as UTF-8; bytes that are no character become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(definition: str) -> Automaton:
    """One compiled automaton per definition and worker."""
    return Automaton(definition)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text by the automaton of the definition at path ``tokenizer``.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers),
    ids_sha256 (of the decimal ids joined by commas), decoded.  Null texts
    count as empty: no ids, an empty decoded text.
    """
    definition = shared_file(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(definition.value)
        decimal = [str(k) for k in range(len(machine.labels))]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_groups(texts):
                ids = [machine.encode(t or "") for t in texts[a:b]]
                digests = [hashlib.sha256(",".join(map(decimal.__getitem__, own)).encode()).hexdigest() for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(map(len, ids), pa.int64()),
                     pa.array([np.array(own, "<u4").tobytes() for own in ids], pa.binary()), pa.array(digests),
                     pa.array(map(machine.decode, ids), pa.string())],
                    ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded string")


def automaton_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again, as digests."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return encode_texts(docs, tokenizer_path("byte_bpe_50k.json")).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(cast(decoded AS binary), 256) AS decoded_sha256")
