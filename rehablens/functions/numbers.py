"""Number extraction and null-safe arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rehablens.functions.text import is_blank


def extract_number(col: Column) -> Column:
    """First run of ASCII digits as a double; no digits or null gives null.

    ``'15 Seans'`` gives 15, ``'1.5 h'`` gives 1 and ``'-3'`` gives 3.
    """
    return F.regexp_extract(col, "([0-9]+)", 1).try_cast("double")


def has_number(col: Column) -> Column:
    """True exactly where :func:`extract_number` is not null: the text holds an ASCII digit."""
    return col.rlike("[0-9]")


def split_tokens(col: Column, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``; empty tokens and spaces are kept."""
    return F.split(col, _quote(sep), -1)


def count_tokens(col: Column, sep: str = ",") -> Column:
    """Number of parts that are non-empty after trimming; null counts as none."""
    parts = split_tokens(F.coalesce(col, F.lit("")), sep)
    return F.size(F.filter(parts, lambda t: ~is_blank(t))).cast("int")


def nonempty_tokens(col: Column, sep: str = ",") -> Column:
    """Untrimmed parts of a list with empty parts dropped; null gives an empty array."""
    parts = split_tokens(F.coalesce(col, F.lit("")), sep)
    return F.filter(parts, lambda t: t != F.lit(""))


def safe_divide(num: Column, den: Column) -> Column:
    """Division giving null for a zero or null divisor instead of failing."""
    return F.try_divide(num, den)


def _quote(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
