"""Token ids of whole texts by a public tokenizer file, encoded a piece of text at a time.

White space always ends a word for the tokenizers in use, so a text can be cut
before or at white space and each distinct piece encoded once: frequent words
come from a bounded cache instead of running the merge rules again.
"""

from __future__ import annotations

import os
import re
import struct

from pyspark.sql import SparkSession

from rehablens.llm.workers import keep

#: Unicode white space, as the tokenizers' own split patterns read it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of other characters with the one space before it, or white space up to there.
PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: For tokenizers that drop white space: only what stands between it.
BARE_PIECES = re.compile(f"[^{_SPACE}]+")
#: A split pattern never joins these to a letter or digit before them.
_TAIL = ".,;:!?%$#&*|"
#: A Latin letter or digit at the end that normalising never turns into a letter and a mark.
_LETTER = re.compile("[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]$")
#: A word that every split pattern leaves whole; its letters stay one letter each when normalised.
_LATIN_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u0148\u014a-\u017e]+")
_SAMPLES = ("Word", "\u00c9t\u00e9", "stra\u00dfe", "\u0141\u00f3d\u017a")


def _byte_signs() -> dict[int, str]:
    """The letters that byte-level models write for bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_SIGNS = _byte_signs()

#: Distinct pieces a worker remembers; the cache starts anew when it is full.
CACHE_PIECES = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str):
    """A small file's text as a broadcast, so executors need no local copy.

    Only tokenizer definitions are sent this way: a few megabytes, whatever the corpus.
    """
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def packed(ids: list[int]) -> bytes:
    """The ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Known(dict):
    """Ids by piece; a piece that is missing is encoded and remembered."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        # Words come with and without punctuation after them: only the parts are remembered.
        core = piece.rstrip(_TAIL)
        if core != piece and _LETTER.search(core):
            return self[core] + self[piece[len(core) :]]
        ids = self[piece] = self.encode(piece)
        return ids


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` definition, remembering the ids of pieces."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        ids = [e.ids for e in self.tokenizer.encode_batch(["a", " a", "A", " "], add_special_tokens=False)]
        self.split = BARE_PIECES if ids[0] == ids[1] and not ids[3] else PIECES
        self.lower_cases = ids[0] == ids[2]
        # Whole words can go straight to the merge rules, unless a special token looks like one.
        self.model = None if any(map(_LATIN_WORD.fullmatch, special)) else self.tokenizer.model
        direct = self.model is not None and all(self._merge(w) == self._whole(w) for w in _SAMPLES)
        self.word = _LATIN_WORD if direct else None
        self.known = _Known(self._learn)

    def _pieces(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            return [p for part in self.special.split(text) for p in ([part] if self.special.fullmatch(part) else self.split.findall(part))]
        if self.lower_cases and "<" not in text:  # lower case could make a special token of other text
            text = text.encode().lower().decode()  # A-Z only
        return self.split.findall(text)

    def _whole(self, piece: str) -> bytes:
        return packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _merge(self, word: str) -> bytes:
        """The ids of a word of Latin letters, by the merge rules of a byte-level model alone."""
        word = word.lower() if self.lower_cases else word
        return packed([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_SIGNS))])

    def _learn(self, piece: str) -> bytes:
        return self._merge(piece) if self.word and self.word.fullmatch(piece) else self._whole(piece)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null texts count as empty."""
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, self._pieces(t or ""))) for t in texts]


def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a definition, kept across tasks with the pieces it knows."""
    return keep(definition, lambda: PieceEncoder(definition))


def text_groups(texts: list[str | None], characters: int = 4_000_000):
    """The texts in groups of about so many characters, as (first, last) positions."""
    first = size = 0
    for k, t in enumerate(texts):
        size += len(t or "")
        if size >= characters:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)
