"""Range asymmetric numeral system over a static, shared frequency table.

A block's symbols are dealt to lanes in turn; all lanes advance together, so a
step is a handful of array operations, and share one stream of 32-bit words.
The coder runs from the last step to the first, the decoder from any
checkpoint (the states of all lanes and the place in the stream) onwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
#: Frequencies sum to two to this power.
PRECISION = 20
#: States stay in [2^31, 2^63).
_LOW = _U(1 << 31)
LANES = 1024
#: Steps from one checkpoint to the next.
CHECKPOINT_STEPS = 512


@dataclass
class FrequencyTable:
    """Each symbol's share of the 2^PRECISION slots, and where its slots start."""

    frequency: np.ndarray
    start: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Shares in proportion to ``counts``, at least one slot for every symbol that occurs."""
        counts = np.asarray(counts, dtype=np.int64)
        seen = int(np.count_nonzero(counts))
        if seen > 1 << PRECISION:
            raise ValueError(f"{seen} symbols do not fit {1 << PRECISION} slots")
        frequency = np.zeros(len(counts), dtype=np.int64)
        if seen:
            share = counts / counts.sum()
            frequency = np.where(counts > 0, 1 + np.floor(share * ((1 << PRECISION) - seen)).astype(np.int64), 0)
            frequency[np.argmax(counts)] += (1 << PRECISION) - frequency.sum()
        return cls(frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64))

    def slots(self) -> np.ndarray:
        """The symbol of every slot."""
        return np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


@dataclass
class Stream:
    """Coded symbols: the words, and per checkpoint the place in them and the lanes' states."""

    words: np.ndarray
    places: np.ndarray
    states: np.ndarray


def encode(symbols: np.ndarray, table: FrequencyTable) -> Stream:
    """Code ``symbols``, which must all occur in ``table``."""
    if not len(symbols):
        return Stream(np.empty(0, np.uint32), np.empty(0, np.int64), np.empty((0, LANES), np.uint64))
    if symbols.max() >= len(table.frequency) or not table.frequency[symbols].all():
        raise ValueError("a symbol is missing from the frequency table")
    steps = -(-len(symbols) // LANES)
    rows = np.full(steps * LANES, np.argmax(table.frequency), dtype=np.int64)  # the likeliest fills up
    rows[: len(symbols)] = symbols
    rows = rows.reshape(steps, LANES)
    state = np.full(LANES, _LOW)
    words = np.empty(steps * LANES, np.uint32)
    place = len(words)
    places, states = [], []
    for step in range(steps - 1, -1, -1):
        frequency = table.frequency[rows[step]]
        full = np.flatnonzero(state >= frequency << _U(63 - PRECISION))
        if len(full):
            out = state[full]
            words[place - len(full) : place] = out  # the low 32 bits
            place -= len(full)
            state[full] = out >> _U(32)
        quotient = state // frequency
        state = (quotient << _U(PRECISION)) + (state - quotient * frequency) + table.start[rows[step]]
        if step % CHECKPOINT_STEPS == 0:
            places.append(place)
            states.append(state.copy())
    return Stream(words[place:].copy(), np.array(places[::-1]) - place, np.array(states[::-1]))


def decode(stream: Stream, n: int, table: FrequencyTable, slots: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """The symbols of a block of ``n`` from a checkpoint on; ``slots`` is ``table.slots()``."""
    steps = -(-n // LANES)
    first = checkpoint * CHECKPOINT_STEPS
    if first >= steps:
        return np.empty(0, np.uint32)
    out = np.empty((steps - first, LANES), np.uint32)
    state, place = stream.states[checkpoint].copy(), int(stream.places[checkpoint])
    for step in range(steps - first):
        slot = state & _U((1 << PRECISION) - 1)
        symbol = slots[slot.astype(np.int64)]
        out[step] = symbol
        state = table.frequency[symbol] * (state >> _U(PRECISION)) + slot - table.start[symbol]
        empty = np.flatnonzero(state < _LOW)
        if len(empty):
            state[empty] = state[empty] << _U(32) | stream.words[place : place + len(empty)]
            place += len(empty)
    return out.reshape(-1)[: n - first * LANES]
