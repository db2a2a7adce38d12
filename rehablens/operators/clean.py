"""Row-level cleaning of treatment sheet rows.

All steps are narrow projections (no shuffle) built from column
expressions, except :func:`dedupe_rows`, which is one aggregation with
map-side combining so that many copies of one row collapse before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehablens.functions.numbers import count_tokens, extract_number
from rehablens.functions.text import clean_treatment_name, normalize_text

# Sentinel for an unknown value, as the clinics write it.
UNKNOWN = "Bilinmiyor"
# Label for lumped rare categories and for nationalities outside the groups.
OTHER = "Diğer"

# Nationality groups: the four listed foreign countries, and the home country.
FOREIGN_COUNTRIES = ("Tokelau", "Azerbaycan", "Libya", "Arnavutluk")
HOME_COUNTRY = "Türkiye"
FOREIGN_LABEL = "Yabancı"
HOME_LABEL = "Türk"

# Age bands: right-closed intervals on these edges, with their labels.
AGE_EDGES = (0, 18, 30, 50, 60, 70, 120)
AGE_LABELS = ("Çocuk (0-18)", "Genç (19-30)", "Orta yaş (30-50)", "50-60", "60-70", "70+")

CLEAN_RECORD_COLUMNS = [
    "record_id", "patient_id", "age", "sex", "blood_type", "nationality",
    "chronic_conditions", "department", "allergies", "diagnoses", "treatment_raw",
    "treatment", "treatment_duration", "body_sites", "session_duration", "sessions",
    "minutes", "n_conditions", "entered_at", "exported_at",
]

NORMALIZED_COLUMNS = [
    "treatment", "diagnoses", "body_sites", "department", "allergies", "chronic_conditions",
]


def derive_sheet_columns(df: DataFrame) -> DataFrame:
    """Clean the treatment name and derive sessions, minutes and condition count.

    ``treatment_raw`` keeps the text as entered.  The cleaned ``treatment`` is
    normalised and stripped of side words; ``sessions`` and ``minutes`` are
    the first digit runs of the two duration texts; ``n_conditions`` counts
    the non-blank items of the chronic-condition list.
    """
    return df.withColumns(
        {
            "treatment_raw": F.col("treatment"),
            "treatment": clean_treatment_name(F.col("treatment")),
            "sessions": extract_number(F.col("treatment_duration")),
            "minutes": extract_number(F.col("session_duration")),
            "n_conditions": count_tokens(F.col("chronic_conditions")),
        }
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Cleaned export rows: one per input row, repeated rows kept; columns that are not listed come last."""
    added = [c for c in records.columns if c not in CLEAN_RECORD_COLUMNS]
    return derive_sheet_columns(records).select(*CLEAN_RECORD_COLUMNS, *added)


def normalize_columns(df: DataFrame, columns=NORMALIZED_COLUMNS) -> DataFrame:
    """Normalise free-text columns in place (no words deleted, commas kept)."""
    return df.withColumns({c: normalize_text(F.col(c)) for c in columns})


def recode(col: Column, groups: dict[str, tuple[str, ...]], default: str) -> Column:
    """Map exact values to group labels; anything else, null included, gets ``default``."""
    out = None
    for label, values in groups.items():
        cond = col.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def nationality_group(col: Column) -> Column:
    """Foreign for the four listed countries, home for Türkiye, other otherwise."""
    return recode(col, {FOREIGN_LABEL: FOREIGN_COUNTRIES, HOME_LABEL: (HOME_COUNTRY,)}, OTHER)


def bin_values(col: Column, edges=AGE_EDGES, labels=AGE_LABELS) -> tuple[Column, Column]:
    """Right-closed bins: ``(label, 1-based order)``; outside ``(edges[0], edges[-1]]`` is null."""
    label = order = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (col > lo) & (col <= hi)
        if label is None:
            label, order = F.when(cond, F.lit(labels[i])), F.when(cond, F.lit(i + 1))
        else:
            label, order = label.when(cond, F.lit(labels[i])), order.when(cond, F.lit(i + 1))
    return label, order.cast("int")


def with_age_band(df: DataFrame, age: str = "age") -> DataFrame:
    label, order = bin_values(F.col(age))
    return df.withColumns({"age_band": label, "band_order": order})


def fill_unknown(df: DataFrame, columns, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls in ``columns`` by a sentinel."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls equal to nulls."""
    return df.distinct()
