"""Collapsing repeated records into one row per key.

Nearly every key has few rows, and one aggregation finds its means and modes.  A
mode needs the counts of all distinct texts of its key, so a key with very many
rows, such as a placeholder patient number, would hold all its texts in one task's
memory.  The rows of such crowded key values take a second path: free text is
counted per key and value first, and the counts give the mode.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from rehablens.functions.numbers import has_number
from rehablens.storage import materialize

EPISODE_KEY = ["treatment", "sessions", "patient_id"]
MODEL_KEY = ["patient_id", "treatment"]

MODE_COLUMNS = [
    "sex", "blood_type", "nationality", "chronic_conditions", "department", "allergies",
    "diagnoses", "treatment_duration", "body_sites", "session_duration",
]
EPISODE_MEANS = ["age", "minutes", "n_conditions"]
MODEL_MEANS = ["sessions", "age", "minutes", "n_conditions"]
# Numbers and texts that tell rows apart or repeat another column, so that no mean or mode is taken.
NOT_COLLAPSED = ["record_id", "workbook_id", "row_number", "treatment_raw"]

# A key value with more rows than this is crowded.
CROWDED_ROWS = 10_000


#: Adds columns to rows, each from its own row alone, and leaves the others as they are.
Derive = Callable[[DataFrame], DataFrame]


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def all_not_null(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


# Cleaned columns whose null-ness can be read off the raw text they are
# derived from: the cleaned name is null exactly when the raw name is, and a
# duration number exactly when its text has no digit.
_PRESENT_FROM_SOURCE = {
    "treatment": ("treatment_raw", lambda c: c.isNotNull()),
    "sessions": ("treatment_duration", has_number),
    "minutes": ("session_duration", has_number),
}


def keys_present(df: DataFrame, keys: list[str]) -> Column:
    """True when none of ``keys`` is null, tested on raw source columns where possible.

    A filter on a derived column makes Catalyst inline the whole derivation
    (text normalisation, number extraction) into the filter, so it runs
    twice, and possibly in the scan before rows are spread over the tasks.
    Testing the raw text gives the same rows at the cost of a null check.
    """
    tests = []
    for key in keys:
        source, test = _PRESENT_FROM_SOURCE.get(key, (None, None))
        tests.append(test(F.col(source)) if source in df.columns else F.col(key).isNotNull())
    return reduce(lambda a, b: a & b, tests)


def group_mode(col: str | Column) -> Column:
    """Most frequent non-null value; ties go to the smallest (code-point order)."""
    return F.mode(col, deterministic=True)


def most_counted(n: str, value: str, when: Column) -> Column:
    """The value with the highest count among rows where ``when`` holds; ties go to the smallest."""
    return F.min(F.when(when & F.col(value).isNotNull(), F.struct((-F.col(n)).alias("n"), F.col(value).alias("v"))))["v"]


def _collapse_at_once(
    keyed: DataFrame, keys: list[str], mean_columns: list[str], mode_columns: list[str]
) -> DataFrame:
    """Means and modes in one aggregation; a task holds the distinct texts of a key."""
    return keyed.groupBy(*keys).agg(
        *[F.avg(c).cast("double").alias(c) for c in mean_columns], *[group_mode(c).alias(c) for c in mode_columns]
    )


def count_values(
    keyed: DataFrame, keys: list[str], mean_columns: list[str], mode_columns: list[str], times: Column
) -> DataFrame:
    """What the means and modes of a key follow from, in rows that add up; every row counts ``times`` times.

    ``part`` 0 holds a key's sums and counts of its numbers, and part k how often each
    ``text`` of the k-th mode column occurs (``n``), so no row grows with a key's texts.
    """
    nothing = [F.lit(None).cast("double").alias(c) for c in mean_columns]
    parts = [F.struct(F.lit(0).alias("part"), F.lit(None).cast("string").alias("text"),
                      *[F.col(c).cast("double").alias(c) for c in mean_columns])]
    parts += [F.struct(F.lit(k).alias("part"), F.col(c).alias("text"), *nothing) for k, c in enumerate(mode_columns, 1)]
    each = keyed.select(*keys, times.alias("times"), F.inline(F.array(*parts))).where("part = 0 OR text IS NOT NULL")
    return each.groupBy(*keys, "part", "text").agg(
        F.sum("times").alias("n"), *[F.sum(F.col(c) * F.col("times")).alias(f"sum_{c}") for c in mean_columns],
        *[F.sum(F.when(F.col(c).isNotNull(), F.col("times"))).alias(f"n_{c}") for c in mean_columns],
    )


def collapse_counts(
    counted: DataFrame, keys: list[str], mean_columns: list[str], mode_columns: list[str]
) -> DataFrame:
    """One row per key from the rows of :func:`count_values`."""
    return counted.groupBy(*keys).agg(
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(c) for c in mean_columns],
        *[most_counted("n", "text", F.col("part") == k).alias(c) for k, c in enumerate(mode_columns, 1)],
    )


def crowded_values(df: DataFrame, key: str, times: Column) -> DataFrame:
    """Values of ``key`` with more than ``CROWDED_ROWS`` rows; never more than rows / ``CROWDED_ROWS``."""
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(times).alias("n"))
    # Written, so that the joins know how small it is.
    return materialize(df.sparkSession, sizes.where(F.col("n") > CROWDED_ROWS).select(key), "crowded")


def collapse_records(
    df: DataFrame, keys: list[str], mean_columns: list[str], mode_columns: list[str], derive: Derive = _as_they_are,
    times: str | None = None,
) -> DataFrame:
    """One row per key: mean of each numeric column, mode of each text column.

    Rows with a null key are dropped.  Each column's mode is chosen on its
    own, so one output row can combine values from different input rows.
    ``derive`` computes columns from those of ``df``, only once for every row:
    after the rows of crowded keys are parted from the others.  ``times`` names a column
    that says how many equal rows a row stands for.
    """
    def derived(rows: DataFrame) -> DataFrame:
        rows = derive(rows)
        return rows.where(keys_present(rows, keys)).select(*dict.fromkeys([*keys, *mean_columns, *mode_columns, *([times] if times else [])]))

    # A key that is read as it is, so that counting its rows reads no other column.
    key = next((k for k in keys if k not in _PRESENT_FROM_SOURCE), keys[0])
    n = F.col(times) if times else F.lit(1)
    crowded = crowded_values(derived(df), key, n)
    few, many = derived(df.join(crowded, key, "left_anti")), derived(df.join(crowded, key, "left_semi"))
    if times:  # at most CROWDED_ROWS each
        few = few.withColumn(times, F.explode(F.array_repeat(F.lit(True), n.cast("int"))))
    return _collapse_at_once(few, keys, mean_columns, mode_columns).unionByName(
        collapse_counts(count_values(many, keys, mean_columns, mode_columns, n), keys, mean_columns, mode_columns))


def columns_by_type(df: DataFrame, besides: list[str]) -> tuple[list[str], list[str]]:
    """The numeric and the text columns of ``df``, without those in ``besides``."""
    numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in besides]
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType) and f.name not in besides]
    return numbers, texts


def episodes(rows: DataFrame, derive: Derive = _as_they_are) -> DataFrame:
    """Episode grain: one row per (treatment, sessions, patient_id), of cleaned rows or of those that ``derive`` cleans.

    Columns that the sheet does not have of old come last: numbers as means, texts as modes.
    """
    clean = derive(rows)
    numbers, texts = columns_by_type(clean, [*EPISODE_KEY, *EPISODE_MEANS, *MODE_COLUMNS, *NOT_COLLAPSED])
    out = collapse_records(rows, EPISODE_KEY, [*EPISODE_MEANS, *numbers], [*MODE_COLUMNS, *texts], derive)
    added = [c for c in clean.columns if c in {*numbers, *texts}]
    return out.select(*EPISODE_KEY, *EPISODE_MEANS, *MODE_COLUMNS, *added)


def model_grain(rows: DataFrame, derive: Derive = _as_they_are) -> DataFrame:
    """Model grain: one row per (patient_id, treatment), of rows as in :func:`episodes`; rows with null sessions stay."""
    out = collapse_records(rows, MODEL_KEY, MODEL_MEANS, MODE_COLUMNS, derive)
    return out.select(*MODEL_KEY, *MODEL_MEANS, *MODE_COLUMNS)
