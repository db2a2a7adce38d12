"""Stretches of a text that repeat themselves word by word, found by string synchronising sets.

A run is a stretch of words with smallest period q, at least twice as long as q, that
no neighbouring word extends.  Runs come from loops of a generating model, from
broken page templates or from tables without content, and only their first q words
say anything.

Periods up to ``SMALL_PERIOD`` are found by comparing the words with themselves
shifted.  For longer ones, positions are selected at dyadic scales t by the words
around them alone: position i is selected if, of the windows of t words that start
at i, ..., i + t, the first or the last has the smallest hash.  Equal surroundings
are selected alike, so a run with a period of 3t - 1 to 6t - 2 holds two selected
positions one period apart with equal surroundings.  Every such pair proposes its
distance as a period, and the stretch is extended in both directions as far as the
period holds.

Windows with a period of at most t / 3 never select a position; else a stretch of
one repeated word would select all of its positions and pair them with each other.
They lie in runs of smaller scales, which are known by then.  What this leaves out
are periods whose words are highly periodic themselves; two touching runs of equal
period propose those.

Word windows of 2^k words are told apart by 64-bit hashes, made from the hashes of
their halves; everything else is exact.  Many texts are handled at once, with a word
of its own after each.  A text has to fit in a task's memory, about 200 bytes a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rehablens.llm.texts import mix
from rehablens.llm.tokens import text_groups

WORDS = re.compile("[^\x20\x09-\x0d]+")
#: A run has at least so many words.
LEAST_WORDS = 12
#: Periods up to here are found by shifting; the scales from 4 on cover the longer ones.
SMALL_PERIOD = 10
#: Texts are handled in groups of about so many characters.
GROUP_CHARACTERS = 1_000_000

_U = np.uint64


class Windows:
    """Hashes of all windows of 2^k words, for every k."""

    def __init__(self, words: np.ndarray, longest: int):
        self.n = len(words)
        self.levels = [mix(words.astype(np.uint64) + _U(1))]
        while 2 << len(self.levels) - 1 <= longest:
            half, size = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(mix(half[:-size] * _U(0x9E3779B97F4A7C15) + (half[size:] ^ _U(len(self.levels)))))

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from positions ``a`` and ``b`` on, where a < b."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            hashes = self.levels[k]
            fits = b < len(hashes)
            same = fits.copy()
            same[fits] = hashes[a[fits]] == hashes[b[fits]]
            a[same] += 1 << k
            b[same] += 1 << k
        return a - start

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal before positions ``a`` and ``b``, where a < b."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            hashes, size = self.levels[k], 1 << k
            fits = a >= size
            same = fits.copy()
            same[fits] = hashes[a[fits] - size] == hashes[b[fits] - size]
            a[same] -= size
            b[same] -= size
        return start - a


def _extended(windows: Windows, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows of start, end and period for the proposed periods that hold for two lengths of themselves."""
    start = at - windows.equal_before(at, at + period)
    end = at + period + windows.equal_after(at, at + period)
    long = end - start >= 2 * period
    return np.stack([start[long], end[long], period[long]], axis=1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with its smallest period, by start."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _shifted(words: np.ndarray) -> np.ndarray:
    """Runs with periods up to ``SMALL_PERIOD``."""
    found = []
    for q in range(1, min(SMALL_PERIOD, len(words) // 2) + 1):
        same = np.flatnonzero(words[:-q] == words[q:])
        breaks = np.flatnonzero(np.diff(same) > 1)
        start, last = same[np.r_[0, breaks + 1]] if len(same) else same, same[np.r_[breaks, len(same) - 1]] if len(same) else same
        long = last + 1 - start >= q
        found.append(np.stack([start[long], last[long] + 1 + q, np.full(long.sum(), q)], axis=1))
    return _smallest_periods(np.concatenate([np.empty((0, 3), np.int64), *found]))


def _selected(windows: Windows, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising positions of a scale."""
    hashes = windows.levels[scale.bit_length() - 1]
    # Starts of windows with a small period: those inside a run of that period.
    periodic = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, periodic[:, 0], 1)
    np.add.at(inside, periodic[:, 1] - scale + 1, -1)
    hashes = np.where(np.cumsum(inside[:-1]) > 0, _U(2**64 - 1), hashes)
    least, size = hashes, 1  # of `size` windows in a row
    while size < scale:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:-1], least[1:])  # of scale + 1 windows
    ends = np.minimum(hashes[: len(least)], hashes[scale:])
    return np.flatnonzero((ends == least) & (least < _U(2**64 - 1)))


def _paired(windows: Windows, scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs proposed by selected positions with equal surroundings, 3 * scale - 1 to 6 * scale - 2 words apart."""
    at = _selected(windows, scale, runs)
    around = windows.levels[scale.bit_length()][at]
    order = np.argsort(around, kind="stable")
    at, around = at[order], around[order]
    found = []
    # Equal surroundings are more than scale / 3 words apart, so a position has few partners within reach.
    for k in count(1):
        apart = at[k:] - at[:-k]
        near = (around[k:] == around[:-k]) & (apart < 6 * scale - 1)
        if not near.any():
            break
        near &= apart >= 3 * scale - 1
        found.append(_extended(windows, at[:-k][near], apart[near]))
    return np.concatenate([np.empty((0, 3), np.int64), *found])


def _touching(words: np.ndarray, windows: Windows, scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs whose period consists of highly periodic words: one run of a small period meets another of the same."""
    small = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale - 1)]
    small = small[np.lexsort((small[:, 0], small[:, 2]))]
    meets = (small[1:, 2] == small[:-1, 2]) & (small[1:, 0] <= small[:-1, 1])
    found = [np.empty((0, 3), np.int64)]
    for (start, end, p), (start_2, end_2, _) in zip(small[:-1][meets].tolist(), small[1:][meets].tolist(), strict=True):
        # Where the second run's first words stand in the first run tells the period up to multiples of p.
        unit = words[start_2 : start_2 + p]
        offset = next((k for k in range(p) if (words[start + k : start + k + p] == unit).all()), None)
        if offset is None:
            continue
        longest = min(end - start, end_2 - start_2, 6 * scale - 2)
        period = np.arange((start_2 - start - offset) % p, longest + 1, p)
        period = period[period >= 3 * scale - 1]
        at = np.maximum(start, start_2 - period)
        inside = at + period < end_2
        found.append(_extended(windows, at[inside], period[inside]))
    return np.concatenate(found)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows of start, end and smallest period of all runs of two periods or more, by start.

    ``words`` are non-negative numbers that stand for words; no run is longer than ``longest``.
    """
    longest = len(words) if longest is None else longest
    runs = _shifted(words)
    if longest > 2 * SMALL_PERIOD:
        windows = Windows(words, longest)
        scale = 4
        while 2 * (3 * scale - 1) <= longest:
            runs = _smallest_periods(np.concatenate([runs, _paired(windows, scale, runs), _touching(words, windows, scale, runs)]))
            scale *= 2
    return runs


def text_runs(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Every text's words and its runs of ``LEAST_WORDS`` words or more."""
    words = [WORDS.findall(t) for t in texts]
    number = {w: k for k, w in enumerate(set().union(*words))}
    sizes = np.array([len(own) for own in words])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.empty(starts[-1], np.int64)
    for k, own in enumerate(words):
        joined[starts[k] : starts[k + 1] - 1] = list(map(number.__getitem__, own))
        joined[starts[k + 1] - 1] = len(number) + k  # ends the text
    runs = find_runs(joined, int(sizes.max()))
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    cuts = np.searchsorted(runs[:, 0], starts)
    for k, own in enumerate(words):
        yield own, runs[cuts[k] : cuts[k + 1]] - [starts[k], starts[k], 0]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words without any that a run repeats: of each run, the first period stays."""
    if not len(runs):
        return " ".join(words)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    return " ".join([w for w, r in zip(words, np.cumsum(repeated).tolist(), strict=False) if not r])


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the document's runs by start and period, and its text with each run cut down to one period.

    Words end at white space; in the new text single spaces join them.  A null text counts as
    empty.  Repeated rows are documents of their own, and other columns are ignored.  An empty
    table gives an empty result.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_groups(texts, GROUP_CHARACTERS):
                kept, found = [], []
                for words, runs in text_runs(texts[a:b]):
                    kept.append(collapsed(words, runs))
                    found.append(runs)
                ends = np.cumsum([0, *map(len, found)])
                start, end, period = np.concatenate(found).T
                held = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), held), pa.array(kept, pa.string())], ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, text string")
