"""Periodic runs against brute force.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rehablens.llm import periodic_runs as pr


def _plain(words: list) -> set[tuple[int, int, int]]:
    """Start, end and smallest period of all runs, by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= q:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return {(s, e, q) for (s, e), q in found.items()}


def _found(words: list[int]) -> set[tuple[int, int, int]]:
    return set(map(tuple, pr.find_runs(np.array(words, np.int64)).tolist()))


def test_runs_of_random_repetitive_words():
    rng = random.Random(1)
    for _ in range(1500):
        words: list[int] = []
        while len(words) < rng.choice([5, 40, 300]):
            piece = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randint(1, 30))
            if words and rng.random() < 0.5:
                a = rng.randrange(len(words))
                piece = words[a : a + rng.randint(1, 80)]
            words += piece * rng.choice([1, 1, 2, 5]) + piece[: rng.randrange(len(piece))]
        assert _found(words) == _plain(words)


def test_periods_made_of_highly_periodic_words():
    for unit in ([0, 1], [0, 0, 1], [0, 1, 2, 1]):
        for n in range(8, 90):
            root = (unit * n)[:n]
            words = [9, *root, *root, *root[: n // 2], 8]
            assert _found(words) == _plain(words)
            words = [*root, *root[: n - 3], *root, *root]
            assert _found(words) == _plain(words)


def test_strings_with_known_structure():
    fibonacci, morse = [[0], [0, 1]], [0]
    for _ in range(11):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
        morse += [1 - w for w in morse][: 600 - len(morse)]
    for words in (fibonacci[-1], morse, [5] * 700, []):
        assert _found(words) == _plain(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=120), st.integers(1, 4))
def test_runs_of_any_words(words, times):
    assert _found(words * times) == _plain(words * times)


def test_documents_keep_one_period(spark):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "Go go " * 6, 5: "a b c " * 7, 6: "x " * 11, 7: "w" * 100_000,
             8: " ".join(f"l{k % 700}" for k in range(60_000))}
    for k in range(9, 60):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 60))]
        texts[k] = "  ".join(words * rng.randint(1, 4))
    rows = [(k, t, "own", "own") for k, t in texts.items()]
    frame = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, runs string, words string").repartition(2)
    got = pr.collapse_runs(frame).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = [w for w in pr.WORDS.findall(texts[r.doc_id] or "")]
        runs = {(0, 60_000, 700)} if r.doc_id == 8 else {run for run in _plain(words) if run[1] - run[0] >= 12}
        assert [tuple(run) for run in r.runs] == sorted((s, e - s, q) for s, e, q in runs)
        repeated = {i for s, e, q in runs for i in range(s + q, e)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_no_documents(spark):
    assert pr.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
