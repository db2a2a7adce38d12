"""Collapsing to episodes, group modes, lumping, the split and the fitted feature state."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rehablens.operators import collapse
from rehablens.operators.clean import clean_records
from rehablens.operators.collapse import collapse_records, group_mode
from rehablens.operators.features import (
    category_vocabulary,
    fill_by_group_mode,
    lump_rare,
    numeric_state,
    train_test_split,
    transform_features,
)
from rehablens.sources.export import RECORD_SCHEMA


def test_mode_ties_go_to_smallest_code_point(spark):
    df = spark.createDataFrame([(1, v) for v in ["z", "Ç", "b", "B", None, None]], "k int, v string")
    assert df.groupBy("k").agg(group_mode("v").alias("m")).collect()[0]["m"] == "B"
    nulls = spark.createDataFrame([(1, None)], "k int, v string")
    assert nulls.groupBy("k").agg(group_mode("v").alias("m")).collect()[0]["m"] is None


def test_collapse_drops_null_keys_and_averages(spark):
    df = spark.createDataFrame(
        [(1, "a", 2.0, "x"), (1, "a", None, "y"), (1, "a", 4.0, "y"), (None, "a", 1.0, "z")],
        "k int, t string, n double, s string",
    )
    out = collapse_records(df, ["k", "t"], ["n"], ["s"]).collect()
    assert len(out) == 1 and out[0]["n"] == 3.0 and out[0]["s"] == "y"


def test_crowded_keys_collapse_like_others(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice("ab"), rng.choice([None, 1.0, 2.0]), rng.choice(["x", "y", "Ç", None]),
             rng.choice([None, *"pqrstu"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, t string, n double, s string, u string")
    want = {tuple(r) for r in collapse_records(df, ["k", "t"], ["n"], ["s", "u"]).collect()}
    for most in (0, 100):
        monkeypatch.setattr(collapse, "CROWDED_ROWS", most)
        got = collapse_records(df, ["k", "t"], ["n"], ["s", "u"])
        assert got.columns == ["k", "t", "n", "s", "u"] and {tuple(r) for r in got.collect()} == want
    assert len(want) == 6


def test_episodes_carry_columns_added_later(spark):
    rows = [(1, "Masaj", "10 Seans", 4, "x"), (1, "masaj", "10 seans", 7, "y"), (1, "MASAJ ", "10", None, "y")]
    raw = spark.createDataFrame(rows, "patient_id long, treatment string, treatment_duration string, pain int, ward string")
    missing = [c for c in RECORD_SCHEMA.fieldNames() if c not in raw.columns]
    raw = raw.withColumns({c: F.lit(None).cast(RECORD_SCHEMA[c].dataType) for c in missing})
    out = collapse.episodes(clean_records(raw))
    assert out.columns[-2:] == ["pain", "ward"] and [tuple(r)[-2:] for r in out.collect()] == [(5.5, "y")]


def test_lump_rare(spark):
    df = spark.createDataFrame(
        [("solo15", 15.0), ("solo10", 10.0), ("pair", 15.0), ("pair", 15.0), (None, 15.0), ("frac", 15.5)],
        "t string, sessions double",
    )
    got = [r["o"] for r in lump_rare(df, "t", "o").orderBy(F.col("t").asc_nulls_last(), "sessions").collect()]
    assert got == ["frac", "pair", "pair", "solo10", "Diğer", None]


def test_fill_by_group_mode(spark):
    df = spark.createDataFrame(
        [(1, "g1", "b"), (2, "g1", "a"), (3, "g1", None), (4, "g1", "a"), (5, "g2", None), (6, "g2", None)],
        "id int, g string, v string",
    )
    got = {r["id"]: r["v"] for r in fill_by_group_mode(df, "g", ["v"]).collect()}
    assert got == {1: "b", 2: "a", 3: "a", 4: "a", 5: "Bilinmiyor", 6: "Bilinmiyor"}


def test_split_is_exact_stable_and_disjoint(spark):
    for n in (1, 5, 12, 15, 1000):
        df = spark.createDataFrame([(i, f"t{i % 7}") for i in range(n)], "patient_id long, treatment_key string")
        a = {(r[0], r[1]): r[2] for r in train_test_split(df, ["patient_id", "treatment_key"]).collect()}
        b = {(r[0], r[1]): r[2] for r in train_test_split(
            df.repartition(5, F.rand(1)).orderBy(F.rand(2)), ["patient_id", "treatment_key"]).collect()}
        assert a == b and len(a) == n
        assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * n)


def test_numeric_state_imputes_then_scales(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, None)], "a double, b double")
    got = {r["column"]: r for r in numeric_state(df, ["a", "b"]).collect()}
    assert got["a"]["median"] == 2.5 and got["a"]["mean"] == 4.0
    assert abs(got["a"]["std"] - math.sqrt(((1 - 4) ** 2 + 4 + 1 + 36) / 4)) < 1e-12
    assert got["b"]["median"] == 5.0 and got["b"]["std"] == 0.0 and got["b"]["scale"] == 1.0


def test_vocabulary_and_unseen_categories(spark):
    train = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, None, 3.0)], "id int, c string, x double")
    vocab = category_vocabulary(train, ["c"], first_index=1)
    rows = {r["category"]: r for r in vocab.collect()}
    assert set(rows) == {"a", "b"} and rows["a"]["is_mode"] and rows["b"]["feature_index"] == 2
    state = numeric_state(train, ["x"])
    test = spark.createDataFrame([(4, "b", None), (5, "c", 2.0)], "id int, c string, x double")
    out = transform_features(test, state, vocab, ["id"], ["x"], ["c"]).collect()
    cats = {(r["id"], r["feature"]) for r in out if r["feature_index"] > 0}
    assert cats == {(4, "c=b")}
    nums = {r["id"]: r["value"] for r in out if r["feature_index"] == 0}
    assert nums[4] == 0.0 and nums[5] == 0.0


def test_key_presence_on_raw_columns_equals_null_checks_on_derived_keys(spark):
    """Testing raw texts keeps exactly the rows whose cleaned keys are all present."""
    from rehablens.operators.clean import clean_records
    from rehablens.operators.collapse import EPISODE_KEY, all_not_null, keys_present
    from rehablens.sources.export import RECORD_SCHEMA

    names = [f.name for f in RECORD_SCHEMA.fields]
    base = dict.fromkeys(names)
    # Made-up rows for the test: odd names and durations, not clinic data.
    odd = [
        {"treatment": "Sol Diz", "treatment_duration": "15 Seans", "patient_id": 1},
        {"treatment": "sol", "treatment_duration": "10", "patient_id": 2},
        {"treatment": "  ", "treatment_duration": "x5y", "patient_id": 3},
        {"treatment": None, "treatment_duration": "15", "patient_id": 4},
        {"treatment": "Bel", "treatment_duration": "Seans", "patient_id": 5},
        {"treatment": "Bel", "treatment_duration": "", "patient_id": 6},
        {"treatment": "Bel", "treatment_duration": None, "patient_id": 7},
        {"treatment": "Bel", "treatment_duration": "٣ Seans", "patient_id": 8},
        {"treatment": "Bel", "treatment_duration": "9" * 400, "patient_id": 9},
        {"treatment": "Bel", "treatment_duration": "12", "patient_id": None},
    ]
    rows = [tuple({**base, "record_id": i, **r}[n] for n in names) for i, r in enumerate(odd)]
    clean = clean_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    fast = {r["record_id"] for r in clean.where(keys_present(clean, EPISODE_KEY)).collect()}
    slow = {r["record_id"] for r in clean.where(all_not_null(EPISODE_KEY)).collect()}
    assert fast == slow == {0, 1, 2, 8}


@pytest.mark.parametrize("most", [10_000, 3])
def test_a_row_can_stand_for_several_equal_ones(spark, monkeypatch, most):
    monkeypatch.setattr(collapse, "CROWDED_ROWS", most)
    rows = [("p", 1.0, "b", 2), ("p", 4.0, "a", 1), ("p", None, "a", 3), ("q", 2.0, None, 2), (None, 1.0, "a", 5)]
    counted = spark.createDataFrame(rows, "k string, x double, t string, n long")
    found = collapse.collapse_records(counted, ["k"], ["x"], ["t"], times="n")
    assert sorted(map(tuple, found.collect())) == [("p", 2.0, "a"), ("q", 2.0, None)]
