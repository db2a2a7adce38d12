"""Array operations on the texts of an Arrow batch, shared by the corpus operators.

Words, hashes and shingles of many texts are computed at once on the batch's
own UTF-8 buffer, so no Python object is made per word.  Null texts count as
empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
#: Arrays of up to eight bytes for each of them exist several times at once.
SLICE_BYTES = 1 << 18

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z in lower case; all other bytes, those of non-ASCII letters included, as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[LOWER]


@dataclass
class TextSlice:
    """Some texts in a row: ``first`` is the index of the first in its batch."""

    first: int
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts, and the end of the last


def utf8_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts in slices of about ``slice_bytes``, without copying them."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield TextSlice(first, data[part[0] : part[-1]], part - part[0])
        first = last


_ROOT = int(_BASE)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(texts: TextSlice, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words, and where each text's words start (one more at the end).

    ``breaks`` marks the bytes that end a word.
    """
    n_texts = len(texts.offsets) - 1
    if not len(texts.data):
        return np.empty(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    inside = ~breaks[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = texts.offsets[:-1]
    at = at[at < len(texts.data)]
    begins[at] = inside[at]  # a new text starts a new word
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, texts.offsets)
    if not len(starts):
        return np.empty(0, np.uint64), first
    # A word's hash is a polynomial in its bytes.  Each byte is weighted by its
    # place in the slice; multiplying by the inverse power of the word's start
    # makes the sum independent of where the word stands.
    n = len(texts.data)
    codes = np.where(inside, _BYTE_CODES[texts.data], _U(0)) * _powers_of(_ROOT, n)
    sums = np.add.reduceat(codes, starts)
    return mix(sums * _powers_of(pow(_ROOT, -1, 1 << 64), n)[starts]), first


def shingle_sets(texts: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, and where each text's set starts.

    A text with fewer words has its whole word sequence as its one shingle;
    one without words has an empty set.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    full = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        full = mix(full * _BASE + words[k : k + len(full)])
    sets = []
    for a, n in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if n >= width:
            own = np.sort(full[a : a + n - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif n:
            h = words[a : a + 1]
            for k in range(1, n):
                h = mix(h * _BASE + words[a + k : a + k + 1])
            sets.append(mix(h + _U(n)))  # never equal to a full shingle's hash by construction
        else:
            sets.append(words[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)])
