"""Text normalisation, number extraction and token counting."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rehablens.functions.numbers import count_tokens, extract_number
from rehablens.functions.text import (
    clean_treatment_name,
    fold_to_ascii,
    latin_fold_table,
    normalize_text,
)
from rehablens.plans.common import model_rows


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_treatment_name_edge_cases(spark):
    values = ["  SOL   Omuz ", "Sağ Diz", "İNME", "Solunum", "sol-kol", "Sol", None]
    expected = ["omuz", "sag diz", "inme", "solunum", "-kol", "", None]
    assert _apply(spark, values, clean_treatment_name) == expected


def test_normalize_folds_turkish_and_latin_letters(spark):
    values = ["ÇĞIİÖŞÜ çğıiöşü", "Straße", "Crème  Brûlée", "Łódź\tØre", "ΑΒΓ Ärzte", "a b c"]
    expected = ["cgiiosu cgiiosu", "strasse", "creme brulee", "lodz ore", "αβγ arzte", "a b c"]
    assert _apply(spark, values, normalize_text) == expected


def test_whitespace_set_matches_python(spark):
    # Python's str.split() white space includes the information separators.
    values = ["a\x1cb", " \x1f x \x0b", "a b"]
    assert _apply(spark, values, normalize_text) == ["a b", "x", "a b"]


def test_extract_number(spark):
    values = ["15 Seans", "1.5 h", "-3", "yok", None, "15Seans", " 15 Seans "]
    assert _apply(spark, values, extract_number) == [15.0, 1.0, 3.0, None, None, 15.0, 15.0]


def test_count_tokens(spark):
    values = ["a, b", "a,a", "a, ,", "", None, " ,\t, x"]
    assert _apply(spark, values, count_tokens) == [2, 2, 1, 0, 0, 1]


def _latin_alphabet() -> list[str]:
    src, _, multi = latin_fold_table()
    letters = set(src) | {ch for ch, _ in multi} | set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    # Keep letters whose lower-case form the table also covers.
    covered = letters | set("0123456789")
    return sorted(c for c in letters if all(x in covered or x.isascii() or unicodedata.combining(x)
                                            for x in c.lower()))


latin_text = st.text(alphabet=st.sampled_from(_latin_alphabet() + [" ", "\t", "\xa0", "1", "5"]), max_size=20)


@settings(max_examples=12, deadline=None)
@given(st.lists(latin_text, min_size=1, max_size=40))
def test_normalize_laws(spark, values):
    once = _apply(spark, values, normalize_text)
    twice = _apply(spark, once, normalize_text)
    upper = _apply(spark, [v.upper() for v in values], normalize_text)
    assert once == twice
    assert all(out.isascii() for out in once), list(zip(values, once))
    for v, out, up in zip(values, once, upper):
        if v.upper().lower() == v.lower():
            assert out == up, (v, out, up)


def test_fold_keeps_other_scripts(spark):
    assert _apply(spark, ["日本", "кириллица", "ñandú"], fold_to_ascii) == ["日本", "кириллица", "nandu"]


def test_rows_are_cleaned_once(spark, data_dir):
    # The rows of crowded keys are parted from the others before names are cleaned, not after.
    plan = model_rows(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("LeftAnti") < plan.index("LeftSemi")
    assert "regexp_replace" not in plan[plan.index("LeftSemi"):]
